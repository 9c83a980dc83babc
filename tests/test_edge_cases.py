"""Inputs at the edge of what the parsers and exact decisions promise. All rows are made up."""

import pytest

from statloom.operators import inference, recommend


@pytest.mark.parametrize("n", [7, 11, 13])
def test_a_constant_word_share_has_no_fit(spark, n):
    reviews = spark.createDataFrame([(i, "a b c", float(i % 5 + 1), i % 2 == 0) for i in range(n)], "review_id int, review_text string, overall double, verified boolean")
    fits = inference.fit_models(inference.association_sums(spark, reviews)).collect()
    assert len(fits) == 6 and all(f["beta"] is None and f["p"] is None for f in fits)


def test_ratings_finer_than_four_decimals_are_refused(spark):
    ratings = spark.createDataFrame([("u", "i", 4.12341), ("v", "i", 4.12344)], "reviewer_id string, asin string, rating double")
    with pytest.raises(ValueError, match="four decimals"):
        recommend.mean_center(ratings)
