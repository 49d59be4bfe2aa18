"""Vehicle rating jobs: batch results against SQL, per-class and approximate results,
and file streams with several batches."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_as_sql, duck, rows_of
from tablewise.plans import vehicles
from tablewise.sources import write_csv
from tablewise.streaming.runner import RunDirs

BATCH_CASES = [
    ("vehicles_make_class", vehicles.MAKE_CLASS_SQL),
    ("vehicles_null_profile", vehicles.NULL_PROFILE_SQL),
    ("vehicles_co2_by_class", vehicles.CO2_BY_CLASS_SQL),
    ("vehicles_co2_by_make", vehicles.CO2_BY_MAKE_SQL),
    ("vehicles_distinct_rows", vehicles.DISTINCT_ROWS_SQL),
    ("vehicles_class_variants", vehicles.CLASS_VARIANTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", BATCH_CASES)
def test_batch_matches_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    assert_same_as_sql(getattr(vehicles, name)(spark, tables), duck(tables), sql)


def test_make_class_is_ordered(spark, sf001):
    keys = [(r[0], r[1]) for r in vehicles.vehicles_make_class(spark, sf001).collect()]
    assert keys == sorted(keys)


def test_lowest_co2_per_class_against_brute_force(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = vehicles.vehicles_lowest_co2_per_class(spark, tables).collect()
    expected = duck(tables).sql("""
        SELECT vehicle_class, list(co2_emission ORDER BY co2_emission)[1:3]
        FROM vehicle_ratings WHERE co2_emission IS NOT NULL GROUP BY vehicle_class""").fetchall()
    by_class: dict = {}
    for r in got:
        by_class.setdefault(r["vehicle_class"], []).append((r["rank"], r["co2_emission"]))
    assert {k: [c for _, c in sorted(v)] for k, v in by_class.items()} == {k: list(v) for k, v in expected}
    assert all(sorted(rank for rank, _ in v) == list(range(1, len(v) + 1)) for v in by_class.values())


def test_quantiles_within_tolerance(spark, sf001):
    got = {r["fuel_type"]: r for r in vehicles.vehicles_co2_quantiles_approx(spark, sf001).collect()}
    values = duck(sf001).sql("SELECT fuel_type, list(co2_emission ORDER BY co2_emission) FROM vehicle_ratings "
                             "WHERE co2_emission IS NOT NULL GROUP BY fuel_type").fetchall()
    for fuel, ordered in values:
        n = len(ordered)
        row = got[fuel]
        assert row["row_count"] == n
        for q, name in [(0.5, "median_co2"), (0.9, "p90_co2")]:
            import math
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(ordered) if v == row[name]]
            assert min(abs(p - target) for p in positions) <= max(0.01 * n, 0.5)


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The sf0.001 ratings landed as four CSV files with headers, in their own folder."""
    import tempfile
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ratings")
    write_csv(spark.read.parquet(f"{sf0001}/vehicle_ratings.parquet").repartition(4), folder)
    return folder


STREAM_CASES = [
    ("vehicles_stream_ingest", vehicles.STREAM_INGEST_SQL),
    ("vehicles_count", vehicles.COUNT_SQL),
    ("vehicles_four_cylinder", vehicles.FOUR_CYLINDER_SQL),
    ("vehicles_engine_range", vehicles.ENGINE_RANGE_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM_CASES)
def test_streams_equal_batch_sql(spark, sf0001, landing, name, sql):
    assert_same_as_sql(getattr(vehicles, name)(spark, landing, files_per_batch=1), duck(sf0001), sql)


@pytest.mark.parametrize("name,where,cols", [
    ("vehicles_small_engine", "engine_size < 1.5", "make, model, engine_size"),
    ("vehicles_premium_fuel", "fuel_type = 'Z'", "make, model, fuel_type")])
def test_unordered_limits_are_sub_multisets(spark, sf0001, landing, name, where, cols):
    got = rows_of(getattr(vehicles, name)(spark, landing, files_per_batch=1).collect())
    pool = rows_of(duck(sf0001).sql(f"SELECT {cols} FROM vehicle_ratings WHERE {where}").fetchall())
    assert len(got) == min(10, len(pool))
    remaining = list(pool)
    for row in got:
        remaining.remove(row)


@pytest.mark.parametrize("name,col", [("vehicles_city_counts", "fuel_con_city"),
                                      ("vehicles_highway_counts", "fuel_con_hwy")])
def test_rarest_values(spark, sf0001, landing, name, col):
    got = getattr(vehicles, name)(spark, landing, files_per_batch=1).collect()
    counts = dict(duck(sf0001).sql(f"SELECT {col}, count(*) FROM vehicle_ratings WHERE {col} < 7 "
                                   "GROUP BY 1").fetchall())
    assert len(got) == min(10, len(counts))
    assert all(counts[r[0]] == r[1] for r in got)
    tenth = sorted(counts.values())[len(got) - 1]
    assert max(r[1] for r in got) == tenth


def test_bmw_lowest_co2_keeps_the_lowest_values(spark, sf0001, landing, scratch):
    dirs = RunDirs.under(f"{scratch}/bmw")
    got = vehicles.vehicles_bmw_lowest_co2(spark, landing, dirs=dirs, files_per_batch=1).collect()
    expected = [v for (v,) in duck(sf0001).sql(
        "SELECT co2_emission FROM vehicle_ratings WHERE make = 'BMW' "
        "ORDER BY co2_emission NULLS LAST LIMIT 10").fetchall()]
    assert [r["co2_emission"] for r in got] == expected
    again = vehicles.vehicles_bmw_lowest_co2(spark, landing, dirs=dirs).collect()
    assert rows_of(again) == rows_of(got)


def test_restart_reads_only_new_files(spark, sf0001, scratch):
    folder = f"{scratch}/in"
    source = spark.read.parquet(f"{sf0001}/vehicle_ratings.parquet")
    first, second = source.randomSplit([0.5, 0.5], seed=3)
    write_csv(first.repartition(2), folder)
    dirs = RunDirs.under(f"{scratch}/job")
    assert vehicles.vehicles_count(spark, folder, dirs=dirs).first()[0] == first.count()
    second.repartition(2).write.mode("append").csv(folder, header=True)
    assert vehicles.vehicles_count(spark, folder, dirs=dirs).first()[0] == source.count()


def test_fanout_runs_each_query_with_its_own_output(spark, sf0001, landing):
    got = {r["query"]: r["rows"] for r in vehicles.vehicles_stream_fanout(spark, landing, files_per_batch=1).collect()}
    assert got["count"] == 1 and got["four_cylinder"] == 1 and got["premium_fuel"] == 10
    expected = duck(sf0001).sql(vehicles.ENGINE_RANGE_SQL).fetchall()
    assert got["engine_range"] == len(expected)


def test_streams_over_an_empty_folder_return_empty_typed_results(spark, scratch):
    folder = f"{scratch}/empty"
    os.makedirs(folder)
    ingest = vehicles.vehicles_stream_ingest(spark, folder)
    assert ingest.count() == 0 and ingest.columns == vehicles.COLUMNS
    assert [tuple(r) for r in vehicles.vehicles_count(spark, folder).collect()] == [(0,)]
    assert vehicles.vehicles_bmw_lowest_co2(spark, folder).count() == 0


def test_continuous_run_keeps_counting_new_files(spark, sf0001, scratch):
    from tablewise.streaming.runner import start, to_batch_log
    from tablewise.streaming.tables import BatchLog
    folder = f"{scratch}/in"
    source = spark.read.parquet(f"{sf0001}/vehicle_ratings.parquet")
    write_csv(source, folder)
    counts = vehicles.row_count(vehicles.rating_stream(spark, folder))
    log = BatchLog(spark, f"{scratch}/out", counts.schema)
    query = start(counts, to_batch_log(log), f"{scratch}/ck", "complete",
                  trigger={"processingTime": "1 second"}, wait=False)
    try:
        query.processAllAvailable()
        assert log.last_result().first()[0] == source.count()
        source.write.mode("append").csv(folder, header=True)
        query.processAllAvailable()
        assert log.last_result().first()[0] == 2 * source.count()
    finally:
        query.stop()


def test_replayed_batch_keeps_the_ten_lowest(spark, sf0001, landing, scratch):
    dirs = RunDirs.under(f"{scratch}/bmw")
    first = rows_of(vehicles.vehicles_bmw_lowest_co2(spark, landing, dirs=dirs, files_per_batch=1).collect())
    commits = os.path.join(dirs.checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = rows_of(vehicles.vehicles_bmw_lowest_co2(spark, landing, dirs=dirs, files_per_batch=1).collect())
    assert again == first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consumption_outliers_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_as_sql(vehicles.vehicles_consumption_outliers(spark, tables), duck(tables),
                       vehicles.CONSUMPTION_OUTLIERS_SQL)
