"""What goes with what: products that share buyers, and companies that suit a student."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.common import ACCEPTED, skill_set
from tessera.plans import placement, retail

FEW_PRODUCTS = 64        # longer baskets are multiplied as a matrix instead of paired one by one
TILE = 1024              # products on each side of such a matrix
PAIRS = 4_000_000        # pairs held at once
GROUP_STUDENTS = 50_000  # students and companies that are compared in one task, on average at most
GROUP_COMPANIES = 20_000


def _light_pairs(codes: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pair, count) over baskets of equal size, a row each, of ascending product codes below ``n``."""
    left, right = np.triu_indices(codes.shape[1], 1)
    step = max(PAIRS // max(len(left), 1), 1)
    for start in range(0, len(codes), step):
        rows = codes[start:start + step]
        yield np.unique(rows[:, left] * n + rows[:, right], return_counts=True)


def _heavy_pairs(baskets: list[np.ndarray], n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same over large baskets of any size: shared buyers are a product of 0/1 matrices."""
    for low in range(0, n, TILE):
        left = _members(baskets, low)
        for high in range(low, n, TILE):
            shared = left.T @ _members(baskets, high)
            a, b = np.nonzero(np.triu(shared, 1) if low == high else shared)
            yield (a + low) * n + b + high, shared[a, b].astype("i8")


def _members(baskets: list[np.ndarray], low: int) -> np.ndarray:
    out = np.zeros((len(baskets), TILE), "f4")
    for row, codes in zip(out, baskets):
        row[codes[(codes >= low) & (codes < low + TILE)] - low] = 1
    return out


def shared_buyers(baskets: DataFrame) -> DataFrame:
    """(a, b, shared) for every pair of products, a before b, in the same ``products`` array
    of at least one row, each without repeats. Pairs are counted before they are shuffled, so
    a customer who bought nearly everything costs one row and a short matrix product."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, names = pd.factorize(np.concatenate(batch["products"].to_list()), sort=True)
            sizes = batch["products"].map(len).to_numpy()
            own = [np.sort(part) for part in np.split(codes.astype("i8"), np.cumsum(sizes)[:-1])]
            found = [pair for size in np.unique(sizes[sizes <= FEW_PRODUCTS])
                     for pair in _light_pairs(np.array([own[i] for i in np.flatnonzero(sizes == size)]), len(names))]
            heavy = [own[i] for i in np.flatnonzero(sizes > FEW_PRODUCTS)]
            for pairs, shared in [*found, *(_heavy_pairs(heavy, len(names)) if heavy else ())]:
                yield pd.DataFrame({"a": names[pairs // len(names)], "b": names[pairs % len(names)], "shared": shared})
    counted = baskets.select("products").where(F.size("products") > 1).mapInPandas(count, "a string, b string, shared bigint")
    return counted.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def product_companions(purchases: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others whose buyers overlap most with its own: buyers of
    both over buyers of either. Ties go to the smaller id; a companion has at least one
    shared buyer."""
    bought = retail.sales_rows(purchases, "customer_id", "product_id").where("customer_id is not null and product_id is not null")
    baskets = bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("products"))
    buyers = bought.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n"))
    pairs = shared_buyers(baskets)
    both = pairs.select(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "shared").union(pairs.select("b", "a", "shared"))
    joined = both.join(buyers, "product_id").join(buyers.select(F.col("product_id").alias("companion_id"), F.col("n").alias("m")), "companion_id")
    scored = joined.withColumn("similarity", F.col("shared") / (F.col("n") + F.col("m") - F.col("shared")))
    best = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "companion_id")
    return scored.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= k).select(
        "product_id", "companion_rank", "companion_id", F.col("shared").alias("shared_buyers"), "similarity")


def _flags(rows: np.ndarray, codes: np.ndarray, n: int, tile: range) -> np.ndarray:
    """``n`` rows with a 1 for each of their codes in ``tile``."""
    low = tile.start
    inside = (codes >= low) & (codes < tile.stop)
    out = np.zeros((n, len(tile)), "f4")
    out[rows[inside], codes[inside] - low] = 1
    return out


def _positions(lists: pd.Series, index: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """(row, position in ``index``) of every listed value that the index holds."""
    rows = np.repeat(np.arange(len(lists)), lists.map(len).to_numpy())
    found = index.get_indexer(np.concatenate(lists.to_list()))
    return rows[found >= 0], found[found >= 0]


def _best_matches(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` best of some companies for each of some students of one branch. Shared skills
    are a product of 0/1 matrices."""
    def best(students: pd.DataFrame, companies: pd.DataFrame) -> pd.DataFrame:
        found = []
        companies = companies.sort_values("company_id", ignore_index=True)
        n, total = len(companies), companies["required"].map(len).to_numpy("i8")
        if n:
            skills = pd.Index(np.unique(np.concatenate(companies["required"].to_list())))
            asking, asked = _positions(companies["required"], skills)
            # Shares of skills as ranks, so that one number orders by share and then by id.
            shares = np.arange(total.max() + 1)[:, None] * 100.0 / np.maximum(np.arange(total.max() + 1), 1)
            ranks = np.unique(shares, return_inverse=True)[1].reshape(shares.shape)
        step = max(PAIRS // max(n, 1), 1)
        for start in range(0, len(students) if n else 0, step):
            some = students.iloc[start:start + step]
            having, had = _positions(some["skills"], skills)
            shared = np.zeros((len(some), n), "f4")
            for low in range(0, len(skills), TILE):
                tile = range(low, min(low + TILE, len(skills)))
                shared += _flags(having, had, len(some), tile) @ _flags(asking, asked, n, tile).T
            shared = shared.astype("i8")
            fits = (shared > 0) & (some["cgpa"].to_numpy("f8")[:, None] >= companies["min_cgpa"].to_numpy("f8"))
            fits &= companies["lenient"].to_numpy("?") | some["clear"].to_numpy("?")[:, None]
            fits[_positions(some["applied"], pd.Index(companies["company_id"]))] = False
            order = np.where(fits, ranks[shared, total] * n + np.arange(n)[::-1], -1)
            top = np.argpartition(order, n - k, axis=1)[:, n - k:] if n > k else np.broadcast_to(np.arange(n), order.shape)
            rows, at = np.nonzero(np.take_along_axis(fits, top, axis=1))
            top = top[rows, at]
            found.append(pd.DataFrame({"student_id": some["student_id"].to_numpy()[rows], "company_id": companies["company_id"].to_numpy()[top],
                                       "matched_skills": shared[rows, top], "required_skills_total": total[top]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["student_id", "company_id", "matched_skills", "required_skills_total"])
    return best


def company_recommendations(students: DataFrame, companies: DataFrame, applications: DataFrame, k: int = 5) -> DataFrame:
    """For each student without an accepted offer, the ``k`` companies open to them that ask
    for the largest share of skills they have, among those they have not applied to.

    Students and companies meet by branch, in groups of bounded size. Each group compares all
    its students with all its companies but passes on only the best ``k`` for each student, so
    no pairs are shuffled.
    """
    apps = placement.applications_once(applications.select("application_id", "student_id", "company_id", "status"))
    placed = apps.where(F.col("st") == ACCEPTED).select("student_id").distinct()
    seekers = placement.students_once(students.select("student_id", "branch", "cgpa", "backlogs", "skills")).join(placed, "student_id", "left_anti")
    applied = apps.groupBy("student_id").agg(F.collect_set("company_id").alias("applied"))
    parts, slices = (max(-(-df.count() // most), 1) for df, most in ((students, GROUP_STUDENTS), (companies, GROUP_COMPANIES)))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    wanted = seekers.join(applied, "student_id", "left").select(
        "student_id", F.lower(F.trim("branch")).alias("branch"), F.col("cgpa").cast("double").alias("cgpa"),
        F.coalesce(F.col("backlogs") == 0, F.lit(False)).alias("clear"), F.array_distinct(skill_set("skills")).alias("skills"),
        F.coalesce("applied", F.array().cast("array<string>")).alias("applied"),
        F.pmod(F.xxhash64("student_id"), F.lit(parts)).cast("int").alias("part"), each(slices).alias("slice"))
    offers = placement.companies_once(companies).where("company_id is not null").select(
        "company_id", F.col("min_cgpa").cast("double").alias("min_cgpa"), F.coalesce(F.col("allows_backlogs") == 1, F.lit(False)).alias("lenient"),
        F.array_distinct(skill_set("required_skills")).alias("required"), F.array_distinct(skill_set("branches_eligible")).alias("branches"),
        F.pmod(F.xxhash64("company_id"), F.lit(slices)).cast("int").alias("slice"), each(parts).alias("part"))
    offers = offers.where(F.size("required") > 0).withColumn("branch", F.explode("branches")).drop("branches")
    group = ["branch", "part", "slice"]
    matches = wanted.where((F.size("skills") > 0) & F.col("branch").isNotNull()).groupBy(*group).cogroup(offers.groupBy(*group)).applyInPandas(
        _best_matches(k), "student_id string, company_id string, matched_skills bigint, required_skills_total bigint")
    matches = matches.withColumn("skill_match_pct", F.col("matched_skills") * 100.0 / F.col("required_skills_total"))
    best = Window.partitionBy("student_id").orderBy(F.col("skill_match_pct").desc(), "company_id")
    top = matches.withColumn("match_rank", F.row_number().over(best)).where(F.col("match_rank") <= k)
    return top.join(companies.select("company_id", "company_name").distinct(), "company_id").select(
        "student_id", "match_rank", "company_id", "company_name", "matched_skills", "required_skills_total", F.col("skill_match_pct").cast("double"))
