"""Feature-building queries against their reference SQL, on the generated tables and on the odd tables."""

import pytest

from cohortlens.plans import features, features_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    (features.presence_feature_selection, features_sql.PRESENCE_FEATURE_SELECTION_SQL),
    (features.central_tendency_features, features_sql.CENTRAL_TENDENCY_FEATURES_SQL),
    (features.knn_impute, features_sql.KNN_IMPUTE_SQL),
    (features.nearest_neighbors, features_sql.NEAREST_NEIGHBORS_SQL),
    (features.auto_sequence_length, features_sql.AUTO_SEQUENCE_LENGTH_SQL),
    (features.fixed_length_sequences, features_sql.FIXED_LENGTH_SEQUENCES_SQL),
    (features.neighbor_average_fill, features_sql.NEIGHBOR_AVERAGE_FILL_SQL),
    (features.encoder_feature_matrix, features_sql.ENCODER_FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_sql(spark, request, data, job, sql):
    root = request.getfixturevalue(data)
    assert_same_rows(job(spark, root), duck(sql, root), tol=1e-7)
