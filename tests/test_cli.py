"""End-to-end tests for every CLI command, covering CSV loads, models, streaming and reports."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from cardsift import Lake, cli, schemas
from cardsift.plans.reports import REPORTS
from cardsift.sources import tables
from cardsift.sources.feeds import Feed
from tests.builders import NOW, make_csv_line, make_df, record, make_request, write_csv
from tests.comparing import sorted_rows, records, collect_tuples

AFTER_HISTORY = "2020-08-01 10:00:00"


class CliRunner:
    """Runs CLI commands against a shared lake, landing zone, feed and model directory."""

    def __init__(self, lake: Lake, folder: Path):
        self.lake = lake
        self.folder = folder
        self._outputs = count()
        self.in_lake = ["--lake", lake.root, "--prefix", lake.prefix]
        self.landing = ["--landing", folder / "in"]
        self.feed = ["--feed", folder / "feed"]
        self.models = ["--models", folder / "models"]
        self.now = ["--now", NOW]

    def run(self, *args: object) -> int:
        return cli.main([str(arg) for arg in args])

    def output(self, *args: object):
        path = self.folder / f"output{next(self._outputs)}"
        assert self.run(*args, "--output", path) == 0
        return self.lake.spark.read.parquet(str(path))

    def progress(self, name: str) -> list:
        return [*self.in_lake, "--checkpoint", self.folder / f"progress-{name}"]

    def stored(self, spec: tables.TableSpec, *columns: str) -> list[tuple]:
        return sorted_rows(self.lake.table(spec).read().select(*columns))


@pytest.fixture(scope="module")
def shell(spark, tmp_path_factory):
    """Return a runner with 200 transactions loaded, a trained model and a feed ingested with all options."""
    runner = CliRunner(Lake.scratch(spark), tmp_path_factory.mktemp("shell"))
    history_lines = [
        make_csv_line(
            f"old{n}",
            trans_date_trans_time=str(datetime(2020, 3, 1, 10) + timedelta(seconds=n)),
            amt="900" if n % 4 == 0 else "10",
            is_fraud=str(int(n % 4 == 0)),
        )
        for n in range(200)
    ]
    holdout_lines = [
        make_csv_line(
            "large", row_id="10", amt="900", trans_date_trans_time=AFTER_HISTORY
        ),
        make_csv_line(
            "small", row_id="9", amt="10", trans_date_trans_time=AFTER_HISTORY
        ),
        "cut,short",
        make_csv_line("small", row_id="8"),
        make_csv_line("invalid", row_id="7", amt="-1"),
        make_csv_line("stray", row_id="6", trans_date_trans_time="2001-01-01 10:00:00"),
        make_csv_line("unsent", row_id="0"),
    ]
    write_csv(runner.folder / "in/raw/train/a.csv", history_lines)
    write_csv(runner.folder / "in/holdout/b.csv", holdout_lines)

    assert runner.run("report", "origin_summary", *runner.in_lake) == 1
    assert runner.run("provision", *runner.in_lake) == 0
    assert (
        runner.run("refresh", *runner.landing, *runner.in_lake, *runner.now, "--strict")
        == 1
    )
    assert (
        runner.run(
            "refresh",
            *runner.landing,
            *runner.in_lake,
            *runner.now,
            "--strict",
            "--min-rows",
            8,
        )
        == 0
    )
    golden_args = ["--golden-sample", runner.folder / "golden"]
    assert (
        runner.run(
            "train",
            *runner.in_lake,
            *runner.models,
            *golden_args,
            "--min-leaf-rows",
            10,
        )
        == 0
    )
    assert runner.run("ingest", *runner.feed, *runner.progress("ingest")) == 1
    malformed_df = runner.output(
        "replay", *runner.landing, *runner.feed, *runner.now, "--limit", 5
    )
    assert collect_tuples(malformed_df) == [("holdout/b.csv", 1)]
    options = ["--drop-resends", "--purchase-days", 3650, 366, *runner.models]
    assert runner.run("ingest", *runner.feed, *runner.progress("ingest"), *options) == 0
    return runner


def test_ingest_deduplicates_validates_scores_counts_and_updates_view(spark, shell):
    view_df = spark.table(shell.lake.catalog_name(tables.UNIFIED_VIEW)).filter(
        "origin = 'stream'"
    )
    assert sorted_rows(view_df.select("transaction_id")) == [("large",), ("small",)]
    assert shell.stored(tables.SCORED_LIVE, "transaction_id", "decision") == [
        ("large", "FRAUD"),
        ("small", "LEGIT"),
    ]
    assert shell.stored(tables.ERRORS, "transaction_id", "error_reason") == [
        ("invalid", "non_positive_amount"),
        ("stray", "sink_rejected:date_out_of_range"),
    ]
    assert shell.stored(tables.BATCH_COUNTS, "valid_events", "invalid_events") == [
        (3, 1)
    ]


# Maps each report to an aggregate expression and its expected value for the `shell` fixture.
EXPECTED = {
    "layer_volumes": ("sum(transactions)", 800),
    "lineage_summary": ("max(source_file)", "raw/train/a.csv"),
    "label_domain": ("min(row_count)", 50),
    "cleaning_preview": ("max(merchant_name)", "Corner Shop"),
    "clock_skew_audit": ("sum(distinct_skews)", 200),
    "silver_rule_failures": ("sum(failing_rows)", 0),
    "load_reconciliation": ("sum(kept_rows)", 200),
    "silver_quality": ("sum(frauds)", 50),
    "amount_bands": ("max_by(band, fraud_rate_pct)", "500_to_1000"),
    "class_profile": ("sum(avg_amount)", 910),
    "ml_input_summary": ("sum(fraud_rate_pct)", 25),
    "night_vs_day": ("max(period)", "day"),
    "origin_summary": ("sum(transactions)", 202),
    "seam_continuity": ("string(max(next_stream_ts))", AFTER_HISTORY),
    "duplicate_audit": ("sum(view_rows)", 2),
    "live_fraud_analytics": ("sum(transactions - labelled)", 2),
    "stream_latency": ("sum(events)", 2),
    "throughput_per_minute": ("sum(events)", 2),
    "latest_arrivals": ("sum(amount)", 910),
    "stream_freshness": ("sum(valid_recent * 10 + errors_recent)", 22),
    "errors_by_reason": ("sum(events_today)", 2),
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports(shell, name):
    agg_expr, expected = EXPECTED[name]
    report_df = shell.output("report", name, *shell.in_lake, *shell.now)
    assert collect_tuples(report_df.selectExpr(agg_expr)) == [(expected,)]


def test_transactions_filters_by_time_range(shell):
    result_df = shell.output(
        "transactions", "2020-03-01 10:03:19", AFTER_HISTORY, *shell.in_lake
    )
    assert sorted_rows(result_df.select("origin", "amount")) == [
        ("batch", 10),
        ("stream", 10),
        ("stream", 900),
    ]


def test_follow_and_fault_drill(shell):
    assert (
        shell.run("follow", "counters", *shell.feed, *shell.progress("counters")) == 0
    )
    assert shell.stored(tables.EVENT_COUNTS, "*") == [(4, 1)]
    drill_args = ["--feed", shell.folder / "drill", "--every", 1, "--faults", 2]
    assert (
        collect_tuples(
            shell.output("fault-drill", *shell.landing, *drill_args)[["matched"]]
        )
        == [(True,)] * 2
    )


def test_model_report_and_check_release(shell, caplog):
    report_df = shell.output(
        "model-report", *shell.models, *shell.in_lake, "--version", 1
    )
    metrics = dict(
        collect_tuples(report_df.filter("section = 'metric'").select("item", "value"))
    )
    assert (metrics["eval_rows"], metrics["tp"], metrics["roc_auc"]) == (40, 10, 1)
    assert shell.run("model-report", *shell.models, *shell.in_lake, "--version", 2) == 1
    # The window has only ten fraud rows, so the golden sample is too small; its scores and features match.
    golden_args = ["--golden-sample", shell.folder / "golden"]
    assert shell.run("check-release", *shell.models, *golden_args) == 1
    assert "failed 2 checks" in caplog.text and "mismatches" not in caplog.text


def test_scores_requests_from_file_and_feed(spark, shell):
    bodies = [make_request(amount=900), make_request(amount=0)]
    requests_path = shell.folder / "requests.jsonl"
    requests_path.write_text("\n".join(bodies))
    replies_path = shell.folder / "replies"
    file_args = ["--requests", requests_path, "--json-lines", "--replies", replies_path]
    assert shell.run("score", *shell.models, *file_args) == 0
    scored, rejected = records(
        spark.read.parquet(str(replies_path)).orderBy("request_id")
    )
    assert scored["fraud_score"] > 0.5 and rejected["violations"] == "amount"

    feed = Feed(spark, shell.folder / "requests", schemas.REQUESTS)
    feed.deliver(
        make_df(
            spark, schemas.REQUESTS, [(n, NOW, body) for n, body in enumerate(bodies)]
        )
    )
    assert (
        shell.run(
            "score-feed", *shell.models, "--feed", feed.folder, *shell.progress("q")
        )
        == 0
    )
    assert shell.stored(tables.REPLIES, "*") == sorted_rows(
        spark.read.parquet(str(replies_path))
    )


def test_query_runs_on_dataset_directory(spark, shell):
    bronze_df = make_df(spark, schemas.BRONZE, [record("a"), record("b", is_fraud="1")])
    bronze_df.write.parquet(f"{shell.folder}/set/bronze_transactions.parquet")
    result_df = shell.output(
        "query", "night_vs_day", "--data-dir", shell.folder / "set"
    )
    assert collect_tuples(result_df) == [("day", 2, 1, 50)]


def test_merge_and_maintenance_commands(spark, lake, tmp_path, capsys):
    runner = CliRunner(lake, tmp_path)
    assert runner.run("provision", *runner.in_lake) == 0
    write_csv(tmp_path / "in/raw/train/new.csv", [make_csv_line("new")])
    assert runner.run("merge-files", *runner.landing, *runner.in_lake) == 0
    assert runner.stored(tables.ML_INPUT, "transaction_id") == [("new",)]
    assert runner.stored(tables.FRAUD_ANALYTICS, "total_amount") == [(12.5,)]

    make_df(spark, schemas.LABELS, [("new", 1, NOW)]).write.parquet(
        str(tmp_path / "labels")
    )
    assert (
        runner.run("merge-labels", *runner.in_lake, "--labels", tmp_path / "labels")
        == 0
    )
    assert runner.stored(tables.LABELS, "*") == [("new", 1, NOW)]

    errors_df = make_df(
        spark, schemas.ERRORS, [(NOW - timedelta(days=n), f"{n}") for n in (0, 3, 40)]
    )
    for load_id in ("first", "second"):
        lake.table(tables.ERRORS).append(errors_df, load_id)
    assert runner.run("expire-errors", *runner.in_lake, *runner.now) == 0
    assert runner.stored(tables.ERRORS, "error_reason") == [
        ("0",),
        ("0",),
        ("3",),
        ("3",),
    ]
    report_df = runner.output(
        "compact", *runner.in_lake, *runner.now, "--days", 1, "--list-obsolete"
    )
    assert collect_tuples(report_df) == [(tables.ERRORS.name, NOW.date(), 2, 2, 2, 1)]
    assert capsys.readouterr().out.count("/load_id=") == 6


@pytest.mark.parametrize(
    "words", [[], ["query", "nonsense", "--data-dir", "x"], ["refresh"]]
)
def test_invalid_arguments_exit_with_usage(words, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(words)
    assert "usage:" in capsys.readouterr().err
