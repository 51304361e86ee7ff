"""The catalog jobs on a Hive-enabled session (its own process, metastore in a
scratch folder)."""

import json
import os
import subprocess
import sys
import textwrap

from tests.compare import duckdb_frame
from tests.conftest import data_root

SCRIPT = textwrap.dedent("""
    import json, sys
    from pyspark.sql import SparkSession
    from sluice.plans import clicks
    scratch, data = sys.argv[1], sys.argv[2]
    spark = (SparkSession.builder.master("local[2]").appName("hive-check")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.shuffle.partitions", "4")
             .config("spark.sql.warehouse.dir", scratch + "/warehouse")
             .config("spark.checkpoint.dir", scratch + "/checkpoints")
             .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                     "jdbc:derby:;databaseName=" + scratch + "/metastore;create=true")
             .enableHiveSupport().getOrCreate())
    assert spark.conf.get("spark.sql.catalogImplementation") == "hive"
    rows = clicks.catalog_area_clicks(spark, data, database="shop_hive").collect()
    top = clicks.top_products_by_area(spark, data, database="shop_hive").count()
    print(json.dumps({"rows": [[r.area, r.product_name, r.click_count] for r in rows], "top": top}))
""")


def test_catalog_jobs_on_hive_session(scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT, scratch_dir, folder], capture_output=True, text=True,
                          timeout=600, env=env, cwd=scratch_dir)
    assert done.returncode == 0, done.stderr[-3000:]
    out = json.loads(done.stdout.strip().splitlines()[-1])
    from sluice.plans.clicks import AREA_PRODUCT_CLICKS_DUCKDB_SQL, TOP_PRODUCTS_BY_AREA_DUCKDB_SQL

    expected = duckdb_frame(AREA_PRODUCT_CLICKS_DUCKDB_SQL, folder)
    want = [(a if isinstance(a, str) else None, p, int(c)) for a, p, c in expected.itertuples(index=False)]
    got = [(a, p, c) for a, p, c in out["rows"]]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert out["top"] == len(duckdb_frame(TOP_PRODUCTS_BY_AREA_DUCKDB_SQL, folder))
