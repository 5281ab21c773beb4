from pyspark.sql.functions import expr

from hourbook.learning.encoding import Encoder, FeatureSet
from hourbook.scale.bounds import BROADCAST_LIMIT_SETTING
from tests.support.tasks import measure_total_shuffle_write
from tests.traffic.support import examples


def test_high_cardinality_categories_do_not_force_term_shuffle(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: 100_000})
    text_expr = "array_join(transform(sequence(1, 50), no -> sha2(string((entry_id * 50 + no) % 500), 256)), ' ')"
    df = (
        examples(spark, 500, 500)
        .withColumn("event_text", expr(text_expr))
        .repartition(50)
        .checkpoint()
    )
    encoder = Encoder.fit(df, FeatureSet(categories=("summary",)))
    shuffle_bytes = measure_total_shuffle_write(
        spark,
        lambda: encoder.encode(df, ["entry_id"]).select("entry_id", "value").toArrow(),
    )
    assert shuffle_bytes < 500 * 50 * 64 / 2
