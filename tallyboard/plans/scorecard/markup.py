"""Render scorecards and top lists as HTML pages, and parse KPI cards from rendered pages."""

from collections.abc import Mapping
from datetime import date, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions import ColumnOrName, as_column
from tallyboard.functions.display import NO_VALUE, count_text, escape_html, concat_text
from tallyboard.functions.scoring import map_lookup
from tallyboard.functions.text import or_empty
from tallyboard.plans.scorecard.cards import CARD_TEXT_COLUMNS, with_card_text
from tallyboard.plans.scorecard.kpis import KPIS, PENDING_KPI

# Label of the time zone that the network's times are expressed in.
ZONE_LABEL = "ET"

_PLACEHOLDER_PATTERN = r"\{\{\w+\}\}"
# Matches a marker line left by an unresolved merge conflict.
_CONFLICT_MARKER_PATTERN = r"(?md)^(<{7}|={7}|>{7})( |\r?$)"
_PAGE_END_PATTERN = r"</html>\s*\z"

_PAGE_NAME_EXPR = "coalesce('location-' || franchisee_id, 'network') AS page"
_EMPTY_LIST_HTML = "<li>No appointments scheduled</li>"
_UNAVAILABLE_LIST_HTML = f"<li>{NO_VALUE}</li>"

# CSS class for each card text column.
_CSS_CLASSES = dict(zip(CARD_TEXT_COLUMNS, ("figure", "change", "tier", "span")))


def load_default_template() -> str:
    return files(__package__).joinpath("page.html").read_text(encoding="utf-8")


def build_page_slots(
    scorecards: DataFrame, top_lists: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Return `page`, `franchisee_id` (null for the network) and `slots`, a map of name to HTML.

    `top_lists` may contain `top_locations` and `top_designers`. A missing list renders as a dash.
    """
    pages = (
        with_card_text(scorecards)
        .groupBy(F.expr(_PAGE_NAME_EXPR), "franchisee_id", "display_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("kpi", _card_markup()))).alias(
                "cards"
            )
        )
    )
    slot_exprs = {
        "title": escape_html("display_name"),
        "as_of": F.lit(f"{as_of:%A, %B} {as_of.day}, {as_of.year}"),
        "top_locations": F.lit(_UNAVAILABLE_LIST_HTML),
        "top_designers": F.lit(_UNAVAILABLE_LIST_HTML),
    }
    if "top_locations" in top_lists:
        locations_html = top_lists["top_locations"].select(_list_markup("display_name"))
        slot_exprs["top_locations"] = _markup_or_empty_list(locations_html.scalar())
    if "top_designers" in top_lists:
        top_designers = top_lists["top_designers"]
        page_expr = (
            _PAGE_NAME_EXPR
            if "franchisee_id" in top_designers.columns
            else "'network' AS page"
        )
        designers_html = top_designers.groupBy(F.expr(page_expr)).agg(
            _list_markup("designer", "home_code")
        )
        pages = pages.join(designers_html.toDF("page", "designers"), "page", "left")
        slot_exprs["top_designers"] = _markup_or_empty_list(F.col("designers"))
    non_card_slots = F.map_from_arrays(
        F.lit(list(slot_exprs)), F.array(*slot_exprs.values())
    )
    return pages.select(
        "page", "franchisee_id", F.map_concat("cards", non_card_slots).alias("slots")
    )


def render_pages(pages: DataFrame, template: str, refreshed_at: datetime) -> DataFrame:
    """Render each page, replacing `slots` with `html`, `digest` and `problem` (null if valid).

    The digest excludes the refresh time, so it changes only when the page content does.
    """
    html_without_timestamp = F.aggregate(
        F.map_entries(F.map_filter("slots", lambda _, markup: markup.isNotNull())),
        F.lit(template),
        lambda acc, slot: F.replace(
            acc, concat_text("{{", slot["key"], "}}"), slot["value"]
        ),
    )
    html = F.col("html")
    html_with_timestamp = F.replace(
        html, F.lit("{{refreshed}}"), F.lit(_format_timestamp(refreshed_at))
    )
    validation_error = (
        F.when(
            html.rlike(_PLACEHOLDER_PATTERN),
            concat_text(
                "unfilled slot ", F.regexp_extract(html, _PLACEHOLDER_PATTERN, 0)
            ),
        )
        .when(html.rlike(_CONFLICT_MARKER_PATTERN), "merge conflict marker")
        .when(~html.rlike(_PAGE_END_PATTERN), "cut short")
    )
    rendered = pages.withColumn("html", html_without_timestamp).drop("slots")
    rendered = rendered.withColumns(
        {"html": html_with_timestamp, "digest": F.sha2(html, 256)}
    )
    return rendered.withColumn("problem", validation_error)


def parse_rendered_cards(pages: DataFrame) -> DataFrame:
    """Parse `html` into one row per card: `kpi`, its text columns and the page's `refreshed_text`."""

    def extract_or_null(column: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(column, pattern, 1), F.lit(""))

    cards = F.regexp_extract_all("html", F.lit("(<article id=.*?</article>)"))
    return pages.select("html", F.explode(cards).alias("card")).select(
        extract_or_null("card", r'id="(\w+)"').alias("kpi"),
        *[
            extract_or_null("card", f'"{css_class}[^>]*>([^<]*)').alias(column)
            for column, css_class in _CSS_CLASSES.items()
        ],
        extract_or_null("html", "<time>([^<]*)").alias("refreshed_text"),
    )


def _format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp for display, e.g. 'Tue May 19 · 9:30 AM ET'."""
    time_text = f"{timestamp:%I:%M %p}".removeprefix("0")
    return f"{timestamp:%a %b} {timestamp.day} · {time_text} {ZONE_LABEL}"


def _card_markup() -> Column:
    def render_paragraph(css_class: Column | str, text: ColumnOrName) -> Column:
        return concat_text('<p class="', css_class, '">', as_column(text), "</p>")

    css_classes = _CSS_CLASSES | {
        "change_text": F.expr("concat_ws(' ', 'change', change_state, strength)")
    }
    target_text = concat_text("Target ", count_text("target_value"), " days")
    return F.concat_ws(
        "",
        concat_text(
            '<article id="', F.col("kpi"), '" data-tier="', or_empty("bonus_tier"), '">'
        ),
        concat_text(
            "<h3>", map_lookup("kpi", {kpi.name: kpi.title for kpi in KPIS}), "</h3>"
        ),
        *[
            render_paragraph(css_class, column)
            for column, css_class in css_classes.items()
        ],
        render_paragraph(
            "target", F.when(F.col("kpi") == PENDING_KPI.name, target_text)
        ),
        F.lit("</article>"),
    )


def _list_markup(name_column: str, badge_column: str | None = None) -> Column:
    """Aggregate a top list into HTML, with one `<li>` per row in `list_position` order."""
    badge = (
        concat_text("<small>", escape_html(badge_column), "</small>")
        if badge_column
        else ""
    )
    item = concat_text(
        "<li>",
        escape_html(name_column),
        badge,
        "<b>",
        F.col("appointments"),
        "</b></li>",
    )
    items = F.sort_array(F.collect_list(F.struct("list_position", item.alias("li"))))
    return F.concat_ws("", items["li"])


def _markup_or_empty_list(markup: Column) -> Column:
    return F.coalesce(F.nullif(markup, F.lit("")), F.lit(_EMPTY_LIST_HTML))
