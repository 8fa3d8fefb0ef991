import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from chemfold.tables import table_path


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("chemfold-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chemfold-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="chemfold-test-", dir="/tmp")


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["activities", "assays", "molecules", "sdf_records", "cluster_map", "key_catalog"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    return con


def rows(df_or_pdf, columns=None, digits=6):
    """Sorted tuples of a Spark or pandas frame, doubles rounded, NULLs as None."""
    import math
    pdf = df_or_pdf if hasattr(df_or_pdf, "itertuples") else df_or_pdf.toPandas()
    if columns:
        pdf = pdf[columns]
    out = []
    for r in pdf.itertuples(index=False):
        vals = []
        for v in r:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                vals.append(None)
            elif isinstance(v, float):
                vals.append(round(v, digits))
            elif hasattr(v, "item"):
                vals.append(v.item())
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
