"""Random input tables full of edge cases. All names and malformed values are synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

NBSP = chr(0xA0)
WIDE_SPACE = chr(0x3000)
NEXT_LINE = chr(0x85)

BOUNDARY_DAYS = [
    date.fromisoformat(day)
    for day in """2024-11-02 2024-12-31 2025-01-01 2025-06-30 2025-07-01 2025-09-30 2025-12-31
    2026-01-01 2026-02-19 2026-02-20 2026-03-01 2026-03-21 2026-03-22 2026-04-01 2026-04-20
    2026-04-21 2026-04-22 2026-05-01 2026-05-06 2026-05-07 2026-05-14 2026-05-19 2026-05-20
    2026-05-21 2026-05-22 2026-05-27 2026-05-28""".split()
]
TIMES = [
    time(0),
    time(9, 29, 59, 999999),
    time(9, 30),
    time(14),
    time(23, 59, 59, 999999),
]
CITIES = ["Elm", "Elmwood", "North Oak", "Oak", "Ås", "Q", "Fir & Coast", "Ash.", "Elm"]
LOCATION_NAMES = [
    *[
        "Elm",
        "Elm",
        "ELMWOOD",
        "Elmwood",
        "North Oak",
        "South Oak",
        "north Oak",
        "North West Oak",
    ],
    *[
        "ÅS",
        "Quay",
        "Fir & Coast",
        "Ashx",
        "4471",
        "<b>Yew</b> {{title}}",
        "ü",
        "",
        "Test Site",
    ],
    *[
        "Sales Training",
        "training annex",
        "Yew\n=======\nYew",
        "x" * 3000 + "oak",
        "😀 Elm",
    ],
]
NUMBER_CELLS = [
    *[
        "",
        " ",
        None,
        "1e1",
        "1E+2",
        ".5",
        "5.",
        "-6.5",
        "+7",
        "1,200",
        "$1,200.50",
        "$-3",
        "12d",
    ],
    *[
        "6f",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "0x10",
        "1_000",
        "(12.00)",
        "٣",
        "1 2",
        ".",
        "-0",
    ],
]
DAY_COUNT_CELLS = [
    None,
    "",
    "n/a",
    "41.0",
    "1,024",
    "+41",
    "041",
    "-0",
    "-3",
    "1234567890",
    "4 1",
    "٣",
]
BAD_MANUAL_DATES = [
    *[
        None,
        "",
        "asap",
        "2/29",
        "02/29/2025",
        "2/29/2024",
        "13/01",
        "0/5",
        "4/31/2026",
        "5/5/26",
    ],
    *[
        "2026-05-05",
        "1/1/0000",
        "1/8/0001",
        "12/20/9999",
        "001/2",
        "5/21",
        "5/22",
        "5 /5",
    ],
]
BAD_ISO_DATES = [
    *[
        None,
        "",
        "2026-02-30",
        "2026-5-5",
        "2026-05-05\n",
        " 2026-05-05",
        "0000-00-00",
        "5/5/2026",
    ],
    *[
        "2026-05-05 00:00",
        "2026-05",
        "2062-05-05",
        "0000-01-01",
        "20260505",
        "2026-05-1x",
    ],
]
NOTES = [
    None,
    "",
    " ",
    'a,"b"',
    "a\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "a\rb",
    "façade",
    "#x",
]
CHARGE_TYPES = [
    None,
    "",
    "Fuel Surcharge",
    "FUEL",
    "Refueling",
    "Liftgate",
    " LIFTGATE",
    "Gebühr",
]
NUM_JOBS = 400


class _EdgeCaseRandom(random.Random):
    def mostly(self, default, *edge_cases, share=0.15):
        return self.choice(edge_cases) if self.random() < share else default

    def flag(self, default):
        return self.mostly(default, "y", "n", "Y", "N", "", None, share=0.1)

    def day(self):
        any_day = date(2024, 12, 1) + timedelta(self.randrange(560))
        recent_day = date(2026, 3, 15) + timedelta(self.randrange(75))
        return self.choice([any_day, any_day, recent_day, self.choice(BOUNDARY_DAYS)])

    def moment(self, day=None):
        return datetime.combine(day or self.day(), self.choice(TIMES))

    def key(self, max_id):
        """Return a skewed key up to `max_id`: about a third are 7; some are null or orphaned."""
        return self.mostly(
            self.mostly(self.randint(1, max_id), 7, share=0.33), None, 9001, 9002
        )

    def padded(self, text):
        pads = [
            self.mostly("", " ", "\t", "\n", NBSP, WIDE_SPACE, NEXT_LINE)
            for _ in range(2)
        ]
        return None if text is None else f"{pads[0]}{text}{pads[1]}"

    def money(self):
        return self.mostly(Decimal(self.randint(-5000, 900000)) / 100, None, Decimal(0))

    def measure(self, max_value):
        value = self.randint(1, max_value * 100) / 100
        return self.mostly(
            value, None, 0.0, -5.0, 50.0, 1000.0, math.nan, math.inf, -math.inf
        )

    def typed_date(self, day):
        variants = [
            f"{day:%m/%d/%Y}",
            f"{day.month}/{day.day}/{day.year}",
            f"{day.month}/{day.day}",
        ]
        return self.padded(self.mostly(self.choice(variants), *BAD_MANUAL_DATES))

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _EdgeCaseRandom(seed)
    sale_dates = {job_id: rng.day() for job_id in range(1, NUM_JOBS + 1)}
    return {
        "franchisee": _generate_locations(rng),
        "location_code": [
            {"ord": 20 - index, "city": city, "code": f"C{index}"}
            for index, city in enumerate(CITIES)
        ],
        "kpi_target": _generate_targets(rng),
        "siteuser": [_generate_person(rng, row_id) for row_id in range(1, 61)],
        "appointment": [_generate_appointment(rng, row_id) for row_id in range(1500)],
        "job": [_generate_job(rng, job_id, day) for job_id, day in sale_dates.items()],
        "customer_payment": [
            _generate_payment(rng, row_id, sale_dates) for row_id in range(1500)
        ],
        "job_line": [_generate_job_line(rng, row_id) for row_id in range(1200)],
        "lead_time_feed": rng.with_repeats(
            [_generate_install(rng, sale_dates) for _ in range(600)]
        ),
        "refacing_feed": rng.with_repeats(
            [_generate_refacing_row(rng) for _ in range(500)]
        ),
        "mfg_sheet": rng.with_repeats(
            [_generate_sheet_row(rng, order_no) for order_no in range(700)]
        ),
        "shipment": rng.with_repeats([_generate_shipment(rng) for _ in range(700)]),
        "bonus_weight": [_generate_bonus_weight(rng, row_id) for row_id in range(24)],
        "pnl_close": [_generate_month_close(rng, row_id) for row_id in range(600)],
        "pnl_line": [_generate_posting(rng, row_id) for row_id in range(2000)],
    }


def _generate_locations(rng):
    brands = ["Ondrava Cabinets ", "ONDRAVA CABINETS\t", f"ondrava cabinets{NBSP}", ""]
    names = [rng.padded(rng.choice(brands) + location) for location in LOCATION_NAMES]
    names += [None, "", " ", "Ondrava Cabinets", "Ondrava CabinetsElm", names[1]]
    return [
        {
            "id": franchisee_id,
            "display_name": name,
            "active": "y" if franchisee_id == 7 else rng.flag("y"),
            "exclude_from_reports": "n" if franchisee_id == 7 else rng.flag("n"),
        }
        for franchisee_id, name in enumerate(names, start=1)
    ]


def _generate_targets(rng):
    scales = {
        "system_sales": 20000,
        "refacing_revenue": 9000,
        "claim_pct": 30,
        "tat_days": 18,
    }
    periods = [
        (date(2025, 7, 1), date(2025, 12, 31)),
        (date(2026, 1, 1), date(2026, 6, 30)),
    ]
    keys = [
        (franchisee_id, metric, period)
        for franchisee_id in range(1, 29)
        for metric in scales
        for period in periods
    ]
    rows = []
    for row_id, (franchisee_id, metric, (start, end)) in enumerate(
        rng.sample(keys, 190)
    ):
        is_ratio = metric in ("claim_pct", "tat_days")
        lower_is_better = rng.mostly(is_ratio, True, False)
        target = scales[metric] * rng.uniform(0.3, 2)
        rows.append(
            {
                "id": row_id,
                "franchisee_id": franchisee_id,
                "metric": metric,
                "period_start": start,
                "period_end": rng.mostly(
                    end, start, start - timedelta(3), start + timedelta(40)
                ),
                "target_value": target,
                "min85": target * (1.2 if lower_is_better else 0.8),
                "max115": target * (0.8 if lower_is_better else 1.2),
                "lower_is_better": lower_is_better,
                "cumulative": rng.mostly(not is_ratio, True, False),
            }
        )
    return rows


def _generate_person(rng, row_id):
    return {
        "id": row_id,
        "firstname": rng.choice([None, "", "Ana", " Ana", "ANA", "Ana\t", "Éva", "Bo"]),
        "lastname": rng.choice([None, "", "Vex", "Vex ", "Orm"]),
        "active": rng.flag("y"),
    }


def _generate_appointment(rng, row_id):
    franchisee_id, day = rng.key(28), rng.day()
    local_designer_id = 2 * (franchisee_id or 0) + rng.randrange(2)
    return {
        "id": row_id,
        "franchisee_id": franchisee_id,
        "siteuser_id": rng.mostly(local_designer_id, rng.key(60), share=0.03),
        "customer_id": rng.key(12),
        "appointment_type_id": rng.mostly(rng.choice([4, 30]), 2, None),
        "cancelled": rng.mostly(rng.flag("n"), "y"),
        "active": rng.flag("y"),
        "date_and_time_starts": rng.mostly(rng.moment(day), None, share=0.05),
        "date_added": rng.mostly(rng.moment(day - timedelta(rng.randint(-2, 9))), None),
    }


def _generate_job(rng, job_id, sale_date):
    return {
        "id": job_id,
        "franchisee_id": rng.key(28),
        "customer_id": rng.key(12),
        "job_type_id": rng.mostly(1, 2, None),
        "current_status_id": rng.mostly(2, 19, None, share=0.08),
        "active": rng.flag("y"),
        "order_total": rng.money(),
        "date_added": rng.mostly(rng.moment(sale_date), None, share=0.05),
    }


def _generate_payment(rng, row_id, sale_dates):
    job_id = rng.key(NUM_JOBS)
    payment_date = sale_dates.get(job_id, rng.day()) + timedelta(
        rng.choice([-1, 0, 0, 0, 14, 15, 45])
    )
    return {
        "id": row_id,
        "job_id": job_id,
        "amount": rng.money(),
        "date_added": rng.mostly(rng.moment(payment_date), None, share=0.05),
        "entered_at": rng.moment(
            payment_date + timedelta(rng.choice([-3, 0, 0, 1, 20, 31, 90]))
        ),
        "active": rng.flag("y"),
        "include_flag": rng.flag("y"),
    }


def _generate_job_line(rng, row_id):
    return {
        "id": row_id,
        "job_id": rng.key(NUM_JOBS),
        "product_kind": rng.padded(
            rng.choice(["door", "DOOR", "Drawer", "door hinge", None])
        ),
        "quantity": rng.mostly(rng.randint(-2, 6), None, 2**31 - 1, share=0.05),
    }


def _generate_install(rng, sale_dates):
    job_id = rng.key(NUM_JOBS)
    lead_days = rng.mostly(rng.randrange(100), 0, 69, 70)
    install_date = sale_dates.get(job_id, rng.day()) + timedelta(lead_days)
    under_10_weeks = "Y" if lead_days < 70 else "N"
    return {
        "job_id": job_id,
        "install_date": rng.mostly(install_date, None, rng.day(), rng.day(), share=0.4),
        "days_deposit_to_install": rng.padded(
            rng.mostly(str(lead_days), *DAY_COUNT_CELLS)
        ),
        "under_10_weeks": rng.padded(rng.mostly(under_10_weeks, "y", "Yes", "Y", None)),
    }


def _generate_refacing_row(rng):
    job_id = rng.mostly(
        str(rng.key(NUM_JOBS)), "TOTAL", "total", "", None, "J-7", "007", "9" * 19
    )
    sold_at = f"{rng.day()}{rng.choice(['', ' 10:00:00', 'T23:59:59'])}"
    return {
        "export_id": rng.randrange(150),
        "job_id": rng.padded(job_id),
        "sold_at": rng.mostly(sold_at, *BAD_ISO_DATES),
        "revenue": rng.padded(rng.mostly(str(rng.money()), *NUMBER_CELLS, share=0.3)),
    }


def _generate_sheet_row(rng, order_no):
    order_date = rng.day()
    parent_order_no = (
        order_no - 1 if 100 < order_no < 170 else rng.choice([None, None, rng.key(700)])
    )
    item_count = rng.mostly(
        str(rng.randrange(20)), *NUMBER_CELLS, "1e9", "-1e9", share=0.25
    )
    return {
        "order_no": rng.mostly(order_no, None, rng.randrange(700), share=0.02),
        "parent_order_no": {300: 300, 301: 302, 302: 303, 303: 301, 304: 303}.get(
            order_no, parent_order_no
        ),
        "job_id": rng.key(NUM_JOBS),
        "manufacturer": rng.padded(
            rng.choice(["Alder", "ALDER", "Birch", "C", "D", "", None])
        ),
        "order_type": rng.padded(
            rng.mostly(
                rng.choice(["Job", "Claim", "Reorder"]), "claim", "Sample", "", None
            )
        ),
        "order_date": rng.typed_date(order_date),
        "ship_date": rng.typed_date(order_date + timedelta(rng.randint(-3, 35))),
        "line_items_count": rng.padded(item_count),
        "notes": rng.padded(rng.choice(NOTES)),
    }


def _generate_shipment(rng):
    ship_date = rng.day()
    charges = [
        rng.mostly(
            {"charge_type": rng.choice(CHARGE_TYPES), "amount": rng.measure(40)}, None
        )
        for _ in range(rng.randrange(5))
    ]
    return {
        "tracking_no": rng.mostly(f"T{rng.key(300)}", None, "", "t7", share=0.06),
        "invoice_no": rng.randrange(12),
        "invoice_date": ship_date
        + timedelta(rng.choice([-2, 0, 9, 14, 15, 28, 29, 100])),
        "job_id": rng.key(NUM_JOBS),
        "ship_date": rng.mostly(str(ship_date), *BAD_ISO_DATES),
        "weight": rng.measure(1200),
        "base_freight": rng.measure(300),
        "total": rng.measure(400),
        "is_pallet": rng.choice([True, False, None]),
        "surcharges": rng.mostly(charges, None),
    }


def _generate_bonus_weight(rng, row_id):
    metrics = (
        "system_sales refacing_revenue claim_pct tat_days ebitda_margin Other".split()
    )
    return {
        "id": row_id,
        "period_start": rng.mostly(date(2026, 1, 1), date(2025, 7, 1), share=0.3),
        "metric": metrics[row_id % len(metrics)],
        "bucket": rng.mostly(rng.choice(["overall", "operations"]), "Overall"),
        "weight_pct": rng.randrange(300) / 10,
    }


def _generate_month_close(rng, row_id):
    return {
        "id": row_id,
        "franchisee_id": rng.key(28),
        "month_start": rng.mostly(
            rng.day().replace(day=1), None, rng.day(), share=0.05
        ),
        "closed_on": rng.mostly(rng.day(), None),
    }


def _generate_posting(rng, row_id):
    other_categories = [
        "Revenue",
        "rent",
        "payroll tax",
        "TAX",
        "interest",
        "amortization",
        "",
        None,
        "?",
    ]
    amount = rng.money()
    category = rng.mostly("revenue", *other_categories, share=0.6)
    return {
        "id": row_id,
        "franchisee_id": rng.key(28),
        "booked_on": rng.mostly(rng.day(), None, share=0.05),
        "category": rng.padded(category),
        "amount": amount if category == "revenue" or not amount else -amount,
    }
