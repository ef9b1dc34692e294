from alphapanel.plans import modelling


def test_fold_matrix_columns_in_order(spark, sf001):
    assert modelling.fold_model_matrix(spark, sf001).columns == modelling.FOLD_MATRIX_COLUMNS
