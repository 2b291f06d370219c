"""End-to-end tests for every CLI command."""

import shlex
from pathlib import Path

import pytest

from spokeline.cli import EXIT_REJECTED, EXIT_DRAIN_TIMEOUT, build_parser, main
from spokeline.sources.topics import FileTopic, Start
from spokeline.sources.winners import winners_index, winners_table
from tests.samples import (
    HEADER,
    collect_multiset,
    csv_line,
    day,
    make_messages_df,
    winner,
    write_lines,
)
from tests.side_by_side import run_cases

# Each scenario is a sequence of commands. The last command writes its output to {out}/result.
SCENARIOS = [
    ["csv-to-parquet {drop} {out}/result --files 2"],
    ["export-csv {trips} {out}/result"],
    ["partition-by-day {trips} {out}/result --days 2024-03-01 2024-03-02"],
    ["unify-archives {trips} {trips} {out}/result --strict"],
    ["report {drop} {out}/result"],
    ["sql-report {drop} {out}/result"],
    ["sole-winners {drop} {out}/result"],
    ["top-of-table {tables}/events.parquet ts user_id value {out}/result"],
    [
        "publish-winners {trips} {out}/topic",
        "upsert-winners {out}/topic {out}/table {out}/rejects {run}",
        "export-index {out}/table {out}/result",
    ],
    [
        "replace-winners {winners} {out}/table {out}/rejects {run}",
        "purge-winners {out}/table",
        "sync-index {out}/table {out}/result",
    ],
    [
        "upsert-winners {winners} {out}/table {out}/rejects {run}",
        "replay-dead-letters {out}/rejects {out}/table {out}/result",
    ],
    ["log-winners {winners} {out}/result {run}"],
    ["dead-letters {winners} {out}/result {run}"],
    ["winner-history {winners} {out}/result"],
    ["serve {trips} {out}/topic {out}/table {out}/result {out}/rejects {run}"],
    [
        "csv-to-parquet {drop} {out}/archive",
        "open-ledger {out}/archive {out}/ledger --winners {out}/result",
        "merge-files {drop} {out}/ledger {out}/quarantine",
        "refresh-winners {drop} {out}/ledger {out}/result {run}",
    ],
    ["deduplicate {trips} {out}/result"],
    ["validate {trips} {out}/result {out}/quarantine"],
    ["repair {trips} {out}/result"],
    ["check-drift {drop} {trips} {out}/result"],
    ["check-lines {drop} {out}/result --strict"],
    ["check-files {drop} {out}/result"],
    ["publish-trips {trips} {out}/result"],
    ["publish-files {drop} {out}/result {run}"],
    ["load-files {drop} {out}/result 1 {run}"],
    ["relay-files {drop} {out}/topic {out}/result {run}"],
    ["store-trips {live} {out}/result {run}"],
    ["store-trips-once {live} {out}/result {run}"],
    ["upsert-trips {live} {out}/result {out}/rejects {run}"],
    ["route {live} {out}/result {run}"],
    [
        "watch-trips {live} --rows 1 --checkpoint {out}/first",
        "watch-json {live} --rows 1 --checkpoint {out}/second",
        "archive-topic {live} {out}/result {run} --time-limit none",
    ],
    ["track-winners {live} {out}/result {run}"],
    ["alert-on-records {live} {tables}/stored_winners.parquet {out}/result {run}"],
    ["track-windows {live} {out}/result {out}/untimely {run}"],
    ["track-health {live} {out}/result {run}"],
    ["track-busy-stations {live} {out}/result {run}"],
    ["track-sessions {live} {out}/result {run}"],
    [
        "track-positions {live} {out}/positions {run}",
        "export-table positions {out}/positions {out}/result",
    ],
    ["match-deliveries {drop} {live} {out}/result {run}"],
    ["query daily_top_k {tables}", "query daily_top_k {tables} --target {out}/result"],
    ["index-usage {trips} {out}/result"],
    ["sample {trips} {out}/result --share 0.5 --seed 3"],
    [
        "train duration {trips} {out}/model",
        "score duration {trips} {out}/model {out}/result",
    ],
    ["forecast {trips} 2024-04-24 {out}/result"],
]


def prepare(tmp_path, small_warehouse):
    """Write a sample CSV to the drop folder and return a function that expands a command template into arguments."""
    write_lines(tmp_path / "drop/a.csv", HEADER, csv_line(bike=7))
    placeholders = {
        "out": tmp_path,
        "drop": tmp_path / "drop",
        "run": f"--checkpoint {tmp_path}/checkpoint",
        "tables": small_warehouse,
        "trips": f"{small_warehouse}/trips.parquet",
        "live": f"{small_warehouse}/trip_messages.parquet",
        "winners": f"{small_warehouse}/winner_messages.parquet",
    }
    return lambda command: shlex.split(command.format(**placeholders))


@pytest.fixture
def arguments(spark, small_warehouse, tmp_path):
    return prepare(tmp_path, small_warehouse)


@pytest.fixture(scope="module")
def played(request, spark, small_warehouse, tmp_path_factory):
    root = tmp_path_factory.mktemp("scenarios")

    def run_scenario(lines):
        output_dir = root / str(SCENARIOS.index(lines))
        build_args = prepare(output_dir, small_warehouse)
        return [main(build_args(command)) for command in lines], output_dir / "result"

    return run_cases(request, run_scenario)


@pytest.mark.parametrize("lines", SCENARIOS, ids=lambda lines: lines[-1].split()[0])
def test_commands_succeed_and_write_output(request, played, lines):
    exit_codes, result_dir = played[request.node.nodeid].result()
    assert exit_codes == [0] * len(lines)
    assert any(result_dir.rglob("part-*"))


def test_serve_indexes_csv_and_invalid_export_leaves_index_intact(
    spark, arguments, folder
):
    command = "serve {out}/archive {out}/topic {out}/table {out}/index {out}/rejects {run} --from-csv {drop}"
    assert main(arguments(command)) == 0
    for invalid_table in ("{out}/nowhere", "{out}/archive"):
        assert (
            main(arguments(f"export-index {invalid_table} {{out}}/index"))
            == EXIT_REJECTED
        )
    assert collect_multiset(
        winners_index(spark, f"{folder}/index").read()
    ) == collect_multiset([(day("2024-03-01"), 7, 60)])


def test_rejected_input_and_drain_timeout_have_dedicated_exit_codes(
    arguments, monkeypatch
):
    assert main(arguments("csv-to-parquet {drop} {drop}")) == EXIT_REJECTED
    assert main(arguments("report {out}/nowhere {out}/report")) == EXIT_REJECTED
    monkeypatch.setattr(
        "spokeline.streaming.ingest.archive_topic", lambda topic, archive, run: False
    )
    assert (
        main(arguments("archive-topic {live} {out}/archive {run}"))
        == EXIT_DRAIN_TIMEOUT
    )


@pytest.mark.parametrize("output", ["{drop}", "{drop}/", "file://{out}"])
def test_rejects_output_path_that_would_overwrite_input(
    arguments, folder, caplog, output
):
    assert main(arguments(f"report {{drop}} {output}")) == EXIT_REJECTED
    assert "would destroy" in caplog.text
    assert Path(folder, "drop/a.csv").exists()


def test_upsert_winners_defaults_to_earliest_offsets_and_one_minute_limit(arguments):
    parsed = build_parser().parse_args(
        arguments("upsert-winners topic table rejects {run}")
    )
    assert (parsed.start, parsed.time_limit, parsed.follow) == (
        Start.EARLIEST,
        60,
        False,
    )


@pytest.mark.parametrize(
    "job",
    [
        "upsert-winners {out}/topic {out}/result {out}/rejects",
        "archive-topic {out}/topic {out}/result",
    ],
)
def test_rerun_drains_remaining_backlog_after_timeout(spark, arguments, folder, job):
    backlog_df = make_messages_df(
        spark, [winner("2024-03-01", bike_id, 60) for bike_id in range(40)]
    )
    FileTopic(spark, f"{folder}/topic").append(backlog_df.repartition(20))
    assert (
        main(arguments(f"{job} {{run}} --time-limit 0 --batch-bytes 1"))
        == EXIT_DRAIN_TIMEOUT
    )
    assert main(arguments(f"{job} {{run}}")) == 0
    path = f"{folder}/result"
    result_df = (
        winners_table(spark, path).read()
        if "upsert" in job
        else spark.read.parquet(path)
    )
    assert collect_multiset(result_df.select("offset_no")) == collect_multiset(
        backlog_df.select("offset_no")
    )


def test_rejects_mistyped_ledger_or_table_path_without_side_effects(
    arguments, tmp_path
):
    assert main(arguments("csv-to-parquet {drop} {out}/archive")) == 0
    assert (
        main(arguments("open-ledger {out}/archive {out}/ledger --winners {out}/won"))
        == 0
    )
    paths_before = set(tmp_path.rglob("*"))
    for command in (
        "refresh-winners {drop} {out}/ledgr {out}/won {run}",
        "refresh-winners {drop} {out}/won {out}/ledger {run}",
        "merge-files {drop} {out}/ledgr {out}/quarantine",
        "purge-winners {out}/wno",
    ):
        assert main(arguments(command)) == EXIT_REJECTED
    assert set(tmp_path.rglob("*")) == paths_before
