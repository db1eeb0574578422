"""Explanations of leaderboard rows, on made-up candidates."""

from tessera.plans.explanations import explain

COLUMNS = ("current_title string, years_text string, final_score double, search_hits int, ranking_hits int, background string, "
           "rr double, notice double, open_to_work boolean, days_inactive int, fraud struct<tier: string>, services_factor double")


def _text(spark, **changed):
    row = dict(current_title="Data  Scientist\nII", years_text="6.5", final_score=0.5, search_hits=3, ranking_hits=0,
               background="strong product", rr=0.29, notice=15.0, open_to_work=True, days_inactive=None,
               fraud=("none",), services_factor=1.0) | changed
    return explain(spark.createDataFrame([tuple(row.values())], COLUMNS), ["search", "ranking"]).first()["reasoning"]


def test_all_five_fields_in_one_line(spark):
    assert _text(spark) == ("Fit: excellent (Data Scientist II, 6.5 years); Evidence: search (3); "
                            "Employers: mainly product companies; Behaviour: free in 15 days, looking for work; "
                            "Red flags: answers only 29% of recruiters")


def test_a_candidate_without_merits_or_signals(spark):
    text = _text(spark, final_score=0.0, search_hits=0, background="unclear", rr=0.5, notice=45.0, open_to_work=False)
    assert text == ("Fit: weak (Data Scientist II, 6.5 years); Evidence: none in job descriptions; Employers: not stated; "
                    "Behaviour: nothing notable; Red flags: none")


def test_numbers_far_out_of_range(spark):
    text = _text(spark, rr=7.0, notice=1e300)
    assert "answers 100% of recruiters" in text and text.endswith("tied for 1000000000 days")


def test_red_flags_are_listed_by_weight(spark):
    text = _text(spark, fraud=("high",), services_factor=0.1, rr=0.9, notice=90.0, days_inactive=200)
    assert text.endswith("Behaviour: answers 90% of recruiters, looking for work; Red flags: fails the fraud screen, "
                         "no product experience, tied for 90 days, not seen for 200 days")
