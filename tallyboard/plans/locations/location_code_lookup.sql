WITH unbranded AS (
    SELECT id, display_name,
           regexp_replace(display_name, '^Ondrava Cabinets[\s\v\x85\pZ]', '', 'i') AS rest
    FROM franchisee
), places AS (
    SELECT id, display_name, regexp_replace(rest, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        AS place
    FROM unbranded
), tried AS (
    SELECT id, coalesce(display_name, '') = '' AS unnamed,
           (SELECT arg_min(code, ord) FROM location_code WHERE city = place) AS exact_code,
           (SELECT arg_min(code, ord) FROM location_code
            WHERE place IN ('North ' || city, 'South ' || city, 'East ' || city, 'West ' || city,
                            'Central ' || city, 'Greater ' || city)) AS direction_code,
           (SELECT arg_min(code, ord) FROM location_code
            WHERE contains(lower(place), lower(city))) AS substring_code,
           upper(regexp_replace(place, '[^A-Za-z]', '', 'g')[:3]) AS letters
    FROM places
)
SELECT id AS franchisee_id,
       CASE WHEN unnamed THEN ''
            ELSE coalesce(exact_code, direction_code, substring_code, nullif(letters, ''), '?')
       END AS code,
       CASE WHEN unnamed THEN 'empty'
            WHEN exact_code IS NOT NULL THEN 'exact'
            WHEN direction_code IS NOT NULL THEN 'direction'
            WHEN substring_code IS NOT NULL THEN 'substring'
            ELSE 'fallback' END AS match_kind
FROM tried
