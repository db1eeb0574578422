"""Why a candidate stands where they do: one line of labelled facts for each leaderboard row.

Every line has the same five fields, so that two candidates can be compared at a glance and
the text can be searched. A field lists the facts that hold for the candidate, read from the
columns that the score was computed from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lowest final score of each fit tier.
FIT = {"excellent": 0.7 / 1.5, "good": 0.4 / 1.5, "fair": 0.15 / 1.5, "weak": 0.0}

EMPLOYERS = {
    "pure product": "product companies only",
    "strong product": "mainly product companies",
    "consulting-heavy": "mainly IT services",
    "pure services": "IT services only",
    "unclear": "not stated",
}


def _lookup(key: Column, texts: dict[str, str]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in texts.items() for x in pair]), key)


def _listed(facts: dict[str, Column], none: str) -> Column:
    """The facts whose condition holds, in order; ``none`` if no condition does. A fact may
    hold one ``%d``, which its condition then fills: null means that the fact does not hold."""
    held = [F.when(value.isNotNull(), F.format_string(text, value)) if "%d" in text
            else F.when(value, F.lit(text)) for text, value in facts.items()]
    found = F.array_compact(F.array(*held))
    return F.when(F.size(found) == 0, F.lit(none)).otherwise(F.array_join(found, ", "))


def fit_tier(score: Column) -> Column:
    """Name of the highest tier that the score reaches."""
    return F.coalesce(*[F.when(score >= least, F.lit(name)) for name, least in FIT.items()])


def evidence(families: list[str]) -> Column:
    """Keyword families found in the job descriptions, each with its number of mentions."""
    return _listed({f"{name} (%d)": F.when(F.col(f"{name}_hits") > 0, F.col(f"{name}_hits")) for name in families},
                   "none in job descriptions")


def _whole(value: Column, most: float) -> Column:
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(most), value))).cast("int")


def behaviour() -> Column:
    """What speaks for a quick and certain hire."""
    reply, notice = _whole(F.col("rr") * 100, 100.0), _whole(F.col("notice"), 1e9)
    return _listed({"answers %d%% of recruiters": F.when(F.col("rr") >= 0.7, reply),
                    "free in %d days": F.when(notice <= 30, notice),
                    "looking for work": F.col("open_to_work")}, "nothing notable")


def red_flags() -> Column:
    """What speaks against the candidate, from the fraud screen to a long silence."""
    reply, notice = _whole(F.col("rr") * 100, 100.0), _whole(F.col("notice"), 1e9)
    return _listed({"fails the fraud screen": F.col("fraud.tier") == "high",
                    "doubtful profile": F.col("fraud.tier").isin("medium", "low"),
                    "no product experience": F.col("services_factor") < 1,
                    "answers only %d%% of recruiters": F.when(F.col("rr") < 0.3, reply),
                    "tied for %d days": F.when(notice > 60, notice),
                    "not seen for %d days": F.when(F.col("days_inactive") > 120, F.col("days_inactive"))}, "none")


def explain(top: DataFrame, families: list[str]) -> DataFrame:
    """Add ``reasoning`` to scored candidates: fit, evidence, employers, behaviour, red flags.

    White space in a job title, line breaks included, becomes single spaces, so that the
    text stays on one line.
    """
    title = F.trim(F.regexp_replace("current_title", r"(?U)\s+", " "))
    fields = {"Fit": F.format_string("%s (%s, %s years)", fit_tier(F.col("final_score")), title, F.col("years_text")),
              "Evidence": evidence(families), "Employers": _lookup(F.col("background"), EMPLOYERS),
              "Behaviour": behaviour(), "Red flags": red_flags()}
    return top.withColumn("reasoning", F.array_join(
        F.array(*[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]), "; "))
