"""Spark sessions for the tests."""

import sys
import traceback
from concurrent.futures import ThreadPoolExecutor

from plantroom.cli import get_builtin_queries
from plantroom.session import build_session

# The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs, and Hadoop spawns a process per local file.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-Xms2g",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


def build_local_session():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def answer_queries(query_names: list[str], folder: str) -> dict:
    """Run each query in a non-UTC session and map its name to an Arrow table, or to a traceback on failure."""
    spark = build_local_session()
    queries = get_builtin_queries()

    def run_query(name):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        try:
            return queries[name](session, folder).toArrow()
        except Exception:
            return traceback.format_exc()

    slowest_first = query_names[::-1]
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(slowest_first, pool.map(run_query, slowest_first)))
