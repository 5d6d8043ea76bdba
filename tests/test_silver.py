import tempfile

from areastats import jobs
from areastats.plans import silver


def test_silver_layer_replaces_and_documents(spark, sf0001):
    root = tempfile.mkdtemp(prefix="areastats-silver-")
    first = {r.table: r.row_count for r in jobs.build_silver_layer(spark, sf0001, root).collect()}
    second = {r.table: r.row_count for r in jobs.build_silver_layer(spark, sf0001, root).collect()}
    assert first == second and len(first) == 6
    for name, n in first.items():
        assert silver.read_table(spark, root, name).count() == n
        assert n == getattr(jobs, name)(spark, sf0001).count()
    crime = silver.read_table(spark, root, "crime_by_area_year")
    assert crime.schema["annee"].metadata["type"] == "year"
