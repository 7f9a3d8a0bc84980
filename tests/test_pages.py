"""Dashboard pages render the scorecards, and an invalid page never overwrites a valid one."""

import re
from datetime import date, datetime, time
from pathlib import Path

import pytest

from tallyboard.operators.validation import InvalidResult
from tallyboard.plans.scorecard.cards import dashboard_card_text
from tallyboard.plans.scorecard.markup import render_pages
from tallyboard.plans.scorecard.pages import (
    dashboard_pages,
    publish_pages,
    wall_screen_refresh,
)
from tallyboard.plans.scorecard.refresh import scorecard_backfill
from tallyboard.reporting import AS_OF, Period
from tallyboard.sources.schemas import SCHEMAS
from tallyboard.sources.tables import Tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_appointment,
    assert_matches_sql,
    make_job,
    make_location,
    make_payment,
    make_person,
    collect_sorted_rows,
    run_reference_sql,
    stop_before_commit,
)

TEMPLATE = "<html>{{figure}}</html>"
REFRESHED_AT = datetime(2026, 5, 21, 9, 30)


def read_published_pages(output_dir) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(output_dir, "pages").glob("*.html")
    }


def extract_kpi_value(page: str, kpi: str) -> str:
    return re.search(f'id="{kpi}".*?"figure">(.*?)<', page)[1]


def make_pages_df(spark, **values_by_page):
    rows = [(page, None, {"figure": value}) for page, value in values_by_page.items()]
    return spark.createDataFrame(
        rows, "page STRING, franchisee_id LONG, slots MAP<STRING, STRING>"
    )


def test_network_and_location_pages_show_their_own_kpis(spark, awkward, output):
    report_df = dashboard_pages(spark, awkward, output)
    assert set(collect_sorted_rows(report_df, "status")) == {("written",)}
    pages = read_published_pages(output)
    assert len(pages) == 1 + len(run_reference_sql(awkward, "reportable_locations"))
    for card in run_reference_sql(awkward, "dashboard_card_text"):
        card_html = (
            pages["network"].split(f'id="{card.pop("kpi")}"')[1].split("</article>")[0]
        )
        assert all(f">{text}</p>" in card_html for text in card.values() if text)
    assert "Target 18 days" in pages["network"]
    top_locations_html = (
        pages["network"].split("Busiest locations")[1].split("</ol>")[0]
    )
    counts = sorted(
        (row["appointments"] for row in run_reference_sql(awkward, "top_locations")),
        reverse=True,
    )
    assert list(map(int, re.findall(r"<b>(\d+)</b>", top_locations_html))) == counts
    for row in run_reference_sql(awkward, "top_designers"):
        assert (
            f"<li>{row['designer']}<small>{row['home_code']}</small>"
            in pages["network"]
        )
    for row in run_reference_sql(awkward, "location_scorecard"):
        if row["kpi"] == "system_sales":
            assert (
                f">${row['current_value']:,.0f}<"
                in pages[f"location-{row['franchisee_id']}"]
            )
    for row in run_reference_sql(awkward, "location_bonus_tiers"):
        if row["payout_pct"] is not None and row["metric"] != "tat_days":
            card = f'id="{row["metric"]}" data-tier="{row["tier"]}"'
            assert card in pages[f"location-{row['franchisee_id']}"]


def test_names_are_escaped_and_all_ties_are_listed(spark, tables, output):
    # Synthetic name containing HTML, a template placeholder and a merge conflict marker.
    name = "<script>A & B {{title}}\n=======\n"
    source = tables(
        franchisee=[make_location(2, name), make_location(3)],
        siteuser=[make_person(n, "<i>", f"{n:02}") for n in range(33)],
        appointment=[make_appointment(2, by=n) for n in range(33)],
    )
    dashboard_pages(spark, source, output)
    pages = read_published_pages(output)
    assert "&lt;script&gt;A &amp; B" in pages["location-2"]
    assert not any("<script>" in page or "<i>" in page for page in pages.values())
    for page in ("network", "location-2"):
        assert re.findall(r"<li>&lt;i&gt; (\d+)", pages[page]) == [
            f"{n:02}" for n in range(33)
        ]
    assert "No appointments scheduled" in pages["location-3"]


def test_only_network_gets_tier_without_target_table(spark, awkward, output):
    inputs = Tables(spark, awkward)
    frames = {name: inputs[name] for name in SCHEMAS if name != "kpi_target"}
    dashboard_pages(spark, Tables(spark, frames=frames), output)
    pages = read_published_pages(output)
    empty_tier_html = 'id="system_sales" data-tier=""'
    assert (
        empty_tier_html in pages["location-7"]
        and empty_tier_html not in pages["network"]
    )


@pytest.mark.parametrize(
    "template, figure, problem",
    [
        (TEMPLATE, "1", None),
        (TEMPLATE, None, "unfilled slot {{figure}}"),
        ("<html>{{figures}}</html>", "1", "unfilled slot {{figures}}"),
        ("<html>\n<<<<<<< ours\n</html>", "1", "merge conflict marker"),
        ("<html>\r\n=======\r\n</html>", "1", "merge conflict marker"),
        ("<html>\n========\n</html>\n", "1", None),
        ("<html>{{figure}}", "1", "cut short"),
    ],
)
def test_detects_invalid_pages(spark, template, figure, problem):
    assert (
        render_pages(make_pages_df(spark, a=figure), template, REFRESHED_AT)
        .first()
        .problem
        == problem
    )


class TestPublishing:
    @pytest.fixture
    def publish(self, spark, output):
        def render_and_publish(
            template=TEMPLATE, refreshed_at=REFRESHED_AT, **values_by_page
        ):
            report_df = publish_pages(
                render_pages(
                    make_pages_df(spark, **values_by_page), template, refreshed_at
                ),
                output,
            )
            return dict(collect_sorted_rows(report_df, "page", "status"))

        return render_and_publish

    def test_writes_only_valid_changed_pages(self, publish, output, caplog):
        publish(a="1", b="1", c="1")
        assert publish(a="1", b="2", c=None) == {
            "a": "unchanged",
            "b": "written",
            "c": "refused",
        }
        assert read_published_pages(output) == {
            "a": "<html>1</html>\n",
            "b": "<html>2</html>\n",
            "c": "<html>1</html>\n",
        }
        assert "Refused the page c" in caplog.text
        files_before = set(Path(output).rglob("*"))
        publish(a="1", b="2", c="1")
        assert set(Path(output).rglob("*")) == files_before

    def test_change_detection_ignores_refresh_time(self, publish):
        timestamped_template = "<html>{{figure}} {{refreshed}}</html>"
        publish(timestamped_template, a="1")
        assert publish(timestamped_template, REFRESHED_AT.replace(hour=11), a="1") == {
            "a": "unchanged"
        }

    def test_overwrites_page_left_by_interrupted_run(self, publish, output):
        publish(a="1")
        with stop_before_commit("page_index", version=3):
            publish(a="2")
        publish(a="1")
        assert read_published_pages(output) == {"a": "<html>1</html>\n"}


def test_corrupt_feeds_render_as_dashes_on_every_page(spark, tables, output, caplog):
    source = tables(**generate_edge_case_tables(seed=1))
    for table in ("shipment", "refacing_feed", "siteuser", "kpi_target"):
        Path(source, f"{table}.parquet").write_bytes(b"made up: not a Parquet file")
    assert set(
        collect_sorted_rows(dashboard_pages(spark, source, output), "status")
    ) == {("written",)}
    for page in (
        read_published_pages(output)[name] for name in ("network", "location-7")
    ):
        assert (
            extract_kpi_value(page, "cost_per_lb")
            == extract_kpi_value(page, "refacing_jobs")
            == "—"
        )
        assert extract_kpi_value(page, "system_sales").startswith("$")
        assert "designers</h3><ol><li>—</li>" in page and "{{" not in page
    assert "Publishing without shipping" in caplog.text


def test_network_page_renders_dashes_when_all_sources_are_missing(
    spark, tmp_path, output
):
    dashboard_pages(spark, tmp_path, output)
    (page,) = read_published_pages(output).values()
    assert re.findall('"figure">(.*?)<', page) == ["—"] * 11


def test_wall_screen_refreshes_in_place_and_keeps_last_valid_page(
    spark, awkward, empty, tmp_path
):
    page_path = tmp_path / "wall" / "index.html"
    initial_df = wall_screen_refresh(
        spark, empty, str(page_path), date(2026, 5, 5), time(12, 5)
    )
    refreshed_df = wall_screen_refresh(spark, awkward, str(page_path))
    assert set(collect_sorted_rows(initial_df, "refreshed_text")) == {
        ("Tue May 5 · 12:05 PM ET",)
    }
    assert set(collect_sorted_rows(refreshed_df, "as_of", "refreshed_text")) == {
        (AS_OF, "Thu May 21 · 9:30 AM ET")
    }
    assert_matches_sql(
        refreshed_df.drop("as_of", "refreshed_text"), awkward, "dashboard_card_text"
    )
    page = page_path.read_text("utf-8")
    assert '<meta http-equiv="refresh" content="300">' in page
    assert all(
        f"<li>{row['designer']}<" in page
        for row in run_reference_sql(awkward, "top_designers")
    )
    with pytest.raises(InvalidResult, match="unfilled slot"):
        wall_screen_refresh(spark, empty, str(page_path), template=TEMPLATE)
    assert page_path.read_text("utf-8") == page


def test_cards_pages_and_backfill_compute_tiers_for_given_period(spark, tables, output):
    # 21 days into May, 5,000,000 projects to 7,380,952 for the month or 6,418,440 for the half-year.
    source = tables(
        franchisee=[make_location(2)],
        job=[make_job(1, total=5_000_000)],
        customer_payment=[make_payment(1, "2026-05-02")],
    )
    may_period = Period.month(AS_OF)
    for build_cards in (dashboard_card_text, wall_screen_refresh):
        cards_df = build_cards(spark, source, period=may_period)
        assert ("system_sales", "On Track") in collect_sorted_rows(
            cards_df, "kpi", "tier_text"
        )
    backfill_df = scorecard_backfill(spark, source, first=AS_OF, period=may_period)
    assert ("system_sales", "ontrack") in collect_sorted_rows(
        backfill_df, "kpi", "bonus_tier"
    )
    dashboard_pages(spark, source, output, period=may_period)
    assert (
        'id="system_sales" data-tier="ontrack"'
        in read_published_pages(output)["network"]
    )
