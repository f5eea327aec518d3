import pytest
from flightdeck.plans import features as P
from tests.conftest import assert_same_rows

CASES = [
    (P.calendar_features, P.CALENDAR_FEATURES_SQL),
    (P.departure_hour_features, P.DEPARTURE_HOUR_FEATURES_SQL),
    (P.engineer_features, P.ENGINEER_FEATURES_SQL),
    (P.label_encode_categoricals, P.LABEL_ENCODE_CATEGORICALS_SQL),
    (P.target_encoding_table, P.TARGET_ENCODING_TABLE_SQL),
    (P.class_balance, P.CLASS_BALANCE_SQL),
    (P.class_weights, P.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _labelled(spark, n_neg, n_pos, dup=0):
    rows = [(i, 0) for i in range(n_neg)] + [(n_neg + i, 1) for i in range(n_pos)]
    rows += [(0, 0)] * dup
    return spark.createDataFrame(rows, "id long, arr_del15 int")
