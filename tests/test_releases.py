"""Tests for reading and importing directories of release files. All data is synthetic."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, format_string, xxhash64

from pricepanel import cli
from pricepanel.jobs.importing import (
    NoValidDeliveriesError,
    import_deliveries,
    parse_release_files,
)
from pricepanel.operators import joins
from pricepanel.plans import releases, steps
from pricepanel.runtime.session import create_local_df
from pricepanel.schema import RELEASE_FILES, RELEASE_LINES
from pricepanel.sources.archive import restore_deliveries
from pricepanel.sources.releases import ReleaseFiles
from tests.builders import QUOTE_HEADER, ZONE_HEADER, quote_line, values, write_release
from tests.comparison import assert_same_rows, collect_tuples


def scan(spark, folder, kind="quotes"):
    return parse_release_files(ReleaseFiles(spark, {1: str(folder)}), kind)


@pytest.fixture
def add(spark, tmp_path):
    """Return a function that adds deliveries to a panel, each given as (name, period, *prices)."""
    folder_ids = count()

    def add_deliveries(*deliveries):
        folders = {}
        for delivery_id, (_, period, *prices) in enumerate(deliveries):
            folder = tmp_path / str(next(folder_ids))
            write_release(
                folder, "A_ZONE.csv", period, "T;B;B1;Z1;'N'", header=ZONE_HEADER
            )
            folders[delivery_id] = write_release(
                folder, "A_VALORI.csv", period, *map(quote_line, prices)
            )
        names = {
            delivery_id: delivery[0] for delivery_id, delivery in enumerate(deliveries)
        }
        return import_deliveries(
            spark, folders, str(tmp_path / "panel"), add=True, names=names
        )

    return add_deliveries


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ragged_latin1_file_is_parsed_using_its_header(spark, tmp_path, line_end):
    lines = [
        '1.650,5;x;"CITTÀ; ""A""";NA;more',
        " ;;\xa0",
        "n.d.",
        "Compr_max;;Comune_descrizione",
    ]
    header = " Compr_max ;;Comune_descrizione;Prov"
    write_release(
        tmp_path, "A_VALORI.csv", 20041, *lines, header=header, line_end=line_end
    )
    columns = ("row_no", "period", "sale_max", "town", "province", "sale_min")
    assert values(scan(spark, tmp_path), *columns) == [
        (1, 20041, 1650.5, 'CITTÀ; "A"', "NA", None),
        (2, 20041, None, None, None, None),
        (3, 20041, None, "Comune_descrizione", None, None),
    ]


def test_blank_header_does_not_drop_data_rows(spark, tmp_path):
    write_release(tmp_path, "A_VALORI.csv", 20041, "a", "b", header="")
    assert values(scan(spark, tmp_path), "row_no") == [1, 2]


def test_reads_paths_with_spaces_and_glob_characters(spark, tmp_path):
    folder = write_release(
        tmp_path / "a [b] 5%", "x*{y} #1_ZONE.csv", 20041, "T", header="Zona"
    )
    assert values(scan(spark, folder, "zones"), "zone_code") == ["T"]


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_files_split_across_tasks_preserve_row_order(
    spark, configure, monkeypatch, tmp_path, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    lines = [
        line for n in range(1, 501) for line in (quote_line(low=n), *[";;"] * (n % 3))
    ]
    for name in "AB":
        write_release(tmp_path, f"{name}_VALORI.csv", 20041, *lines)
    actual = values(scan(spark, tmp_path), "file_id", "row_no", "sale_min")
    assert actual == [(file_id, n, n) for file_id in (1, 2) for n in range(1, 501)]


def test_large_archived_file_is_restored_as_part_files_and_read_in_order(
    spark, tmp_path
):
    file_rows = [
        (n, 1, "A_VALORI.csv", f"Semestre 2004/{n}", QUOTE_HEADER) for n in (1, 2)
    ]
    lines_df = spark.range(2010).orderBy(xxhash64("id")).repartition(5)
    lines_df = lines_df.select(
        expr("id * id - 99 AS line_id"),
        expr("if(id < 2000, 1L, 2L) AS file_id"),
        format_string(quote_line(low="%d"), "id").alias("line_text"),
    )
    files_df = create_local_df(
        spark, [*file_rows, (3, 1, "A_ZONE.csv", "", "")], RELEASE_FILES
    )
    folder = restore_deliveries(
        files_df, lines_df, str(tmp_path / "restored"), ["quotes"]
    )[1]

    large_file_parts, small_file_parts = (
        sorted(path.glob("part-*")) for path in sorted(Path(folder).glob("*.csv"))
    )
    assert len(large_file_parts) > 1
    data_lines = [quote_line(low=n) for n in range(2000, 2010)]
    text = "".join(part.read_text("latin-1") for part in small_file_parts)
    assert text.splitlines() == ["Semestre 2004/2", QUOTE_HEADER, *data_lines]
    assert values(scan(spark, folder), "sale_min", by=["file_id", "row_no"]) == list(
        range(2010)
    )


def test_invalid_deliveries_are_reported_and_skipped(spark, tmp_path):
    periods_by_status = {
        "ok": [20041, 20042],
        "no_quote_files": [],
        "bad_banner": [20041, None, 20061],
        "missing_period": [20041, 20041, 20051],
        "duplicate_period": [20041, 20041],
        "bad_zone_banner": [20041],
    }
    for status, periods in periods_by_status.items():
        (tmp_path / status).mkdir()
        for i, period in enumerate(periods):
            write_release(tmp_path / status, f"{i}_VALORI.csv", period, quote_line())
    (tmp_path / "bad_zone_banner" / "A_ZONE.csv").touch()
    write_release(
        tmp_path / "ok", "A_ZONE.csv", 20091, "T;B;B1;Z1;'N'", header=ZONE_HEADER
    )
    write_release(tmp_path / "ok", "A_VALORI.csv.bak", 20301, quote_line())
    folders = {i: str(tmp_path / status) for i, status in enumerate(periods_by_status)}

    panel = import_deliveries(spark, folders, str(tmp_path / "panel"))
    assert values(panel.deliveries.read(), "status", by=["delivery_id"]) == list(
        periods_by_status
    )
    expected = [(20041, 1, 0, "train"), (20042, 1, 0, "train"), (20091, 0, 1, None)]
    assert values(panel.summary(), "period", "n_quotes", "n_zones", "split") == expected

    initial_rows = collect_tuples(panel.labelled_quotations())
    reimported_panel = import_deliveries(spark, folders, str(tmp_path / "panel"))
    assert_same_rows(
        collect_tuples(reimported_panel.labelled_quotations()), initial_rows
    )


def test_incremental_import_does_not_require_earlier_releases(spark, tmp_path):
    for period in 20041, 20042, 20042:
        folder = write_release(
            tmp_path / str(period), "A_VALORI.csv", period, quote_line()
        )
        write_release(folder, "A_ZONE.csv", period, "T;B;B1;Z1;'N'", header=ZONE_HEADER)
        panel = import_deliveries(spark, {1: folder}, str(tmp_path / "panel"), add=True)
    actual = values(panel.summary(), "period", "n_quotes", "n_zones")
    assert actual == [(20041, 1, 1), (20042, 1, 1)]


def test_load_order_follows_delivery_id_then_line_number(spark, tmp_path):
    folders = {
        delivery_id: write_release(
            tmp_path / str(delivery_id),
            name,
            20041,
            quote_line(sale_min),
            quote_line(sale_min + 1),
        )
        for delivery_id, name, sale_min in [
            (10, "A_VALORI.csv", 3),
            (9, "B_VALORI.csv", 1),
        ]
    }
    quotes_df = import_deliveries(
        spark, folders, str(tmp_path / "panel")
    ).quotations.read()
    assert values(quotes_df, "sale_min", by=["src_row"]) == [1, 2, 3, 4]


def test_panel_data_is_preserved_when_all_deliveries_are_rejected(spark, add, tmp_path):
    panel = add(("north", 20041, 1, 2))
    bad_banner_dir = write_release(
        tmp_path / "misdated", "A_VALORI.csv", None, quote_line()
    )
    for command in ["import", f"--panel={tmp_path}/panel"], [
        "refresh",
        f"--out={tmp_path}",
    ]:
        with pytest.raises(SystemExit, match="bad_banner"):
            cli.run(spark, [*command, "--deliveries", bad_banner_dir])
    assert values(panel.summary(), "period", "n_quotes", "n_zones") == [(20041, 2, 1)]
    assert values(panel.deliveries.read(), "status") == ["bad_banner"]


def test_added_delivery_replaces_only_its_own_rows_and_is_last_in_load_order(add):
    add(("north", 20041, 1, 2), ("south", 20041, 3))
    add(("south", 20042, 4))
    panel = add(("north", 20041, 5))
    quotes_df = panel.quotations.read()
    assert values(quotes_df, "sale_min", by=["src_row"]) == [3, 4, 5]
    assert len(set(values(quotes_df, "src_row"))) == 3
    assert values(panel.summary(), "n_quotes", "n_zones", by=["period"]) == [
        (2, 2),
        (1, 1),
    ]


def test_rejects_update_that_leaves_period_gap_in_its_territory(add):
    add(("north", 20202, 1), ("south", 20211, 3))
    with pytest.raises(NoValidDeliveriesError, match="missing_period"):
        add(("north", 20212, 2))
    panel = add(
        ("north", 20212, 2),
        ("north", 20211, 4),
        ("north", 20211, 5),
        ("north", 20201, 6),
    )
    statuses = values(panel.deliveries.read(), "status", by=["delivery_id"])
    assert statuses == ["missing_period", "ok", "ok", "ok"]
    assert values(panel.quotations.read(), "sale_min", by=["src_row"]) == [1, 3, 5, 6]


def test_empty_correction_deletes_rows_without_rewriting_other_partitions(add):
    original_partition = add(
        ("north", 20201, 1), ("north", 20202, 2)
    ).quotations.of_periods([20201])
    panel = add(("north", 20202))
    assert panel.calendar().periods == (20201,)
    assert (
        panel.quotations.read().inputFiles() == original_partition.read().inputFiles()
    )
    # The empty file still counts as delivered, so adding the next semester leaves no gap.
    assert add(("north", 20211, 3)).calendar().periods == (20201, 20211)


def test_rejected_delivery_is_not_read_past_file_headers(spark, tmp_path):
    valid_dir = write_release(tmp_path / "sound", "A_VALORI.csv", 20041, quote_line())
    invalid_dir = write_release(
        tmp_path / "large", "A_VALORI.csv", None, *[quote_line()] * 1_000_000
    )

    def get_bytes_read():
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    bytes_before = get_bytes_read()
    panel = import_deliveries(
        spark, {1: valid_dir, 2: invalid_dir}, str(tmp_path / "panel")
    )
    assert (
        0
        < get_bytes_read() - bytes_before
        < Path(invalid_dir, "A_VALORI.csv").stat().st_size / 10
    )
    assert values(panel.deliveries.read(), "status", by=["delivery_id"]) == [
        "ok",
        "bad_banner",
    ]


def test_banner_and_header_can_span_part_files(spark, tmp_path):
    (release_dir := tmp_path / "A_ZONE.csv").mkdir()
    for i, text in enumerate(["", "Semestre 2004/1\n", "Zona\nA\n\nB\n", "C\n"]):
        (release_dir / f"part-{i}").write_text(text)
    assert values(scan(spark, tmp_path, "zones"), "row_no", "zone_code") == [
        *enumerate("ABC", 1)
    ]


def test_row_numbers_are_stable_when_parallelism_changes(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "3"}
    )
    write_release(tmp_path, "A_VALORI.csv", 20041, *map(quote_line, range(1, 301)))
    quotes_df = scan(spark, tmp_path)
    configure({"spark.sql.files.minPartitionNum": "17"})
    assert values(quotes_df, "row_no", "sale_min") == [(n, n) for n in range(1, 301)]


def test_raw_values_are_reported_for_file_without_period(spark, tmp_path):
    files_df = create_local_df(
        spark, [(1, 1, "A_VALORI.csv", "Listino", "Prov;Compr_min")], RELEASE_FILES
    )
    files_df.write.parquet(str(tmp_path / "release_files.parquet"))
    lines_df = create_local_df(spark, [(1, 1, " AA ;1.650,5")], RELEASE_LINES)
    lines_df.write.parquet(str(tmp_path / "release_lines.parquet"))
    assert steps.parse_prices(spark, tmp_path).collect() == [
        ("sale_min", "1.650,5", 1, 1650.5)
    ]
    assert steps.clean_text(spark, tmp_path).collect() == [
        ("province", " AA ", 1, "AA")
    ]


def test_import_leaves_no_files_in_checkpoint_dir(spark, awkward_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert releases.import_releases(spark, awkward_dir, str(tmp_path)).count()
    assert set(checkpoint_dir.iterdir()) == paths_before
