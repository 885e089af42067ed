"""Test anomaly scoring and ranking of transactions."""

import math

from pyspark.sql import functions as F

from cupel.models.anomaly import AnomalyModel
from cupel.settings import MAX_BROADCAST_BYTES
from cupel.transactions import CATEGORY_COL, ID_COL
from tests.support.rows import bag, create_df, collect_by_key, make_transaction

BASELINE_TRANSACTIONS = [
    *(
        make_transaction(f"T{i:03d}", category="Toys", amount="10.00")
        for i in range(100)
    ),
    *(
        make_transaction(f"F{i:03d}", category="Furniture", amount="900.00")
        for i in range(100)
    ),
]


def test_injected_anomalies_rank_first_and_report_main_aspect(spark):
    anomalies = [
        make_transaction("HUGE", amount="99999999.99"),
        make_transaction("DEAR", category="Toys", amount="900.00"),
        make_transaction("CASH", payment="Cash"),
        *(
            make_transaction(transaction_id, stars=None)
            for transaction_id in ("NIL1", "NIL2")
        ),
    ]
    df = create_df(spark, BASELINE_TRANSACTIONS + anomalies)
    ranks = collect_by_key(
        AnomalyModel.train(df).rank(df), ID_COL, "anomaly_rank", "main_aspect"
    )
    assert [ranks.pop(row[ID_COL]) for row in anomalies] == [
        (1, "amount"),
        (2, "amount"),
        (3, "payment_method"),
        (4, "rating"),
        (4, "rating"),
    ]
    assert {rank for rank, _ in ranks.values()} <= {6, 106}


def test_value_unseen_in_training_is_anomalous(spark):
    model = AnomalyModel.train(create_df(spark, BASELINE_TRANSACTIONS))
    new_df = create_df(
        spark, [make_transaction("SAME"), make_transaction("LATE", day="2020-01-01")]
    )
    assert collect_by_key(model.score(new_df), ID_COL, "main_aspect") == {
        "SAME": None,
        "LATE": "arrival_lag",
    }


def test_scores_every_rare_pattern_at_high_cardinality(spark, configure):
    configure({MAX_BROADCAST_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    number = F.col("number")
    category = (
        F.when(number < 100, "Toys")
        .when(number < 102, "twice")
        .otherwise(number.cast("string"))
    )
    df = create_df(spark, [make_transaction()]).withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(30_101)))
    )
    df = df.withColumn(CATEGORY_COL, category)
    model = AnomalyModel.train(df)
    assert model.patterns.count() > 60_000
    expected = {
        (0.0,): 100,
        (round(math.log(50), 2),): 2,
        (round(math.log(100), 2),): 30_000,
    }
    assert bag(model.score(df), "anomaly_score") == expected
