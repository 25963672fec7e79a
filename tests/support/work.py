"""Query and stage metrics for a block of code, read from Spark's status stores."""

from contextlib import contextmanager


class ExecutionTracker:
    """Track the queries and stages started between construction and ``finish``."""

    def __init__(self, spark):
        self._spark = spark
        self._store = spark._jsparkSession.sharedState().statusStore()
        self._first_stage = self._next_stage()
        self._earlier_queries = self._query_ids()

    def finish(self):
        self._stages = range(self._first_stage, self._next_stage())
        self._queries = self._query_ids() - self._earlier_queries

    def operators(self, prefix):
        """Yield (description, output row count) for plan operators with the given name prefix."""
        for query_id in self._queries:
            metric_entries = self._java(self._store.executionMetrics(query_id).toSeq())
            metrics_by_id = {entry._1(): entry._2() for entry in metric_entries}
            for node in self._java(self._store.planGraph(query_id).allNodes()):
                if node.name().startswith(prefix):
                    metric_ids = {
                        m.name(): m.accumulatorId() for m in self._java(node.metrics())
                    }
                    row_count = metrics_by_id.get(metric_ids["number of output rows"])
                    yield node.desc(), int((row_count or "0").replace(",", ""))

    def rows_scanned(self, name):
        """Count rows from Parquet scans whose description contains the table or column name."""
        return sum(
            n_rows for scan, n_rows in self.operators("Scan parquet") if name in scan
        )

    def rows_read(self):
        """Count rows from all Parquet scans."""
        return self.rows_scanned("")

    def shuffled_bytes(self):
        """Return the total shuffle write bytes across all stages."""
        app_store = self._spark.sparkContext._jsc.sc().statusStore()
        return sum(
            app_store.lastStageAttempt(stage).shuffleWriteBytes()
            for stage in self._stages
        )

    def largest_result_bytes(self):
        """Return the largest result size, in bytes, that any one stage sent to the driver."""
        app_store = self._spark.sparkContext._jsc.sc().statusStore()
        return max(
            app_store.lastStageAttempt(stage).resultSize() for stage in self._stages
        )

    def _next_stage(self):
        return self._spark.sparkContext._jsc.sc().dagScheduler().nextStageId()

    def _query_ids(self):
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            query.executionId() for query in self._java(self._store.executionsList())
        }

    def _java(self, scala_seq):
        return self._spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq)


@contextmanager
def recorded_work(spark):
    """Yield an ``ExecutionTracker`` whose metrics are available after the block exits."""
    tracker = ExecutionTracker(spark)
    yield tracker
    tracker.finish()
