"""Star tables through JDBC, against an in-process embedded Derby database
(no server: the database lives inside the test's own JVM)."""

from __future__ import annotations

import uuid

from newslake.sources import warehouse as wh
from newslake.sources.seeds import seed_dimensions
from newslake.sources.tables import read_table


def test_dimension_round_trip(spark, small_dir):
    seeds = seed_dimensions(spark, read_table(spark, small_dir, "dimension_files"))
    url = f"jdbc:derby:memory:star{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    wh.write_jdbc(seeds.countries, url, "country", props)
    back = wh.read_jdbc(spark, url, "country", props)
    got = [tuple(r) for r in back.select("country_id", "country_name", "country_code").collect()]
    want = [tuple(r) for r in seeds.countries.select("country_id", "country_name", "country_code").collect()]
    # Ids are unique; names may be NULL, so order by id alone.
    assert sorted(got, key=lambda t: t[0]) == sorted(want, key=lambda t: t[0])
