"""Regularised user and item rating offsets (a baseline predictor), fitted exactly.

The offsets minimise  sum (r - mu - b_u - b_i)^2 + lam * (sum b_u^2 + sum b_i^2).
Setting the gradient to zero gives a sparse symmetric positive-definite
system. Each user's offset is a closed form of the item offsets,
``b_u = (s_u - sum_i c_ui b_i) / (lam + n_u)``, so the system reduces to one
over items only (the Schur complement), which is solved by conjugate
gradients with a diagonal preconditioner: every step applies the reduced matrix with two passes over the
(user, item) pairs - a join and a grouped sum each - plus two scalar
aggregates. Vectors stay distributed DataFrames keyed by item; only scalars
reach the driver. The reduced matrix is at least ``lam`` times the identity,
so a residual norm of ``lam * tol`` bounds every offset's error by ``tol``.

Ratings are first reduced to one row per (user, item) with a count ``c`` and
a residual sum ``s``. Users and items get numbers, and the pairs are stored
twice, packed into lists by user and by item. So a step joins a vector with
one row per list instead of one per pair, and sums by number. Frequent users and
items are joined map-side (``split_join``), and lineage is cut every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.joins import HOT_SHARE, split_join
from fieldwork.session import cut_lineage


#: A list holds about so many pairs; frequent users and items have several.
LIST_PAIRS = 1000


class _System:
    """The reduced matrix and its right side. Vectors are keyed by the numbers ``u`` of users and ``i`` of items."""

    def __init__(self, pairs: DataFrame, user: str, item: str, lam: float):
        self.lam = lam
        sums = lambda key, x: cut_lineage(pairs.groupBy(key).agg(
            F.count(F.lit(1)).alias(f"k_{x}"), F.sum("c").alias(f"n_{x}"), F.sum("s").alias(f"s_{x}")).withColumn(x, F.monotonically_increasing_id()))
        self.users, self.items = sums(user, "u"), sums(item, "i")
        least = HOT_SHARE * _scalar(self.users, F.sum("k_u"))
        hot_users, hot_items = self.users.where(F.col("k_u") >= least), self.items.where(F.col("k_i") >= least)
        numbered = split_join(pairs, self.users.select(user, "u", "k_u"), user, hot_users.select(user))
        numbered = cut_lineage(split_join(numbered, self.items.select(item, "i", "k_i"), item, hot_items.select(item)).select("u", "i", "c", "k_u", "k_i"))
        self.hot = {"u": cut_lineage(hot_users.select("u")), "i": cut_lineage(hot_items.select("i"))}
        self.lists = {x: cut_lineage(numbered.groupBy(x, F.pmod(F.hash(other), F.ceil(F.col(f"k_{x}") / LIST_PAIRS).cast("int")).alias("part")).agg(
            F.collect_list(F.struct(other, "c")).alias("pairs")).drop("part")) for x, other in (("u", "i"), ("i", "u"))}

    def _joined(self, v: DataFrame, key: str) -> DataFrame:
        """Every pair's other number and ``c`` with the row of ``v`` for its ``key``."""
        return split_join(self.lists[key], v, key, self.hot[key]).select(*[c for c in v.columns if c != key], F.inline("pairs"))

    def user_side(self, v: DataFrame, col: str) -> DataFrame:
        """Per user: sum_i c_ui v_i (v keyed by item, value column ``col``)."""
        return self._joined(v.select("i", F.col(col).alias("_v")), "i").groupBy("u").agg(F.sum(F.col("c") * F.col("_v")).alias("cv"))

    def apply(self, v: DataFrame, col: str) -> DataFrame:
        """The reduced matrix times ``v``: (lam + n_i) v_i - sum_u c_ui (sum_j c_uj v_j) / (lam + n_u)."""
        w = self.user_side(v, col).join(self.users, "u").select("u", (F.col("cv") / (F.lit(self.lam) + F.col("n_u"))).alias("w"))
        back = self._joined(w, "u").groupBy("i").agg(F.sum(F.col("c") * F.col("w")).alias("cw"))
        return v.join(self.items.select("i", "n_i"), "i").join(back, "i", "left").select(
            "i", ((F.lit(self.lam) + F.col("n_i")) * F.col(col) - F.coalesce("cw", F.lit(0.0))).alias("av"))

    def start(self) -> DataFrame:
        """Per item the right side ``g`` and the reduced matrix's diagonal ``m``: lam + n_i - sum_u c_ui^2 / (lam + n_u)."""
        share = self.users.select("u", "s_u", (F.lit(self.lam) + F.col("n_u")).alias("d"))
        back = self._joined(share, "u").groupBy("i").agg(
            F.sum(F.col("c") * F.col("s_u") / F.col("d")).alias("cw"), F.sum(F.col("c") * F.col("c") / F.col("d")).alias("cc"))
        return self.items.join(back, "i").select(
            "i", (F.col("s_i") - F.col("cw")).alias("g"), (F.lit(self.lam) + F.col("n_i") - F.col("cc")).alias("m"))

    def user_offsets(self, user: str, b_item: DataFrame) -> DataFrame:
        return self.users.join(self.user_side(b_item, "x"), "u", "left").select(
            user, ((F.col("s_u") - F.coalesce("cv", F.lit(0.0))) / (F.lit(self.lam) + F.col("n_u"))).alias("b"))


def _scalar(df: DataFrame, expr) -> float:
    return df.agg(expr).collect()[0][0] or 0.0


def fit_biases(ratings: DataFrame, user: str, item: str, value: str, lam: float = 10.0,
               tol: float = 1e-5, max_steps: int = 500) -> tuple[float, DataFrame, DataFrame]:
    """Fit ``mu`` and offsets; returns (mu, user offsets (user, b), item offsets (item, b)).

    Every item offset is within ``tol`` of the exact minimiser (the residual
    bound above), and user offsets follow from them in closed form.
    """
    mu = ratings.agg(F.avg(value)).collect()[0][0]
    if mu is None:
        none = F.lit(None).cast("double")
        return 0.0, ratings.select(user).where(F.lit(False)).withColumn("b", none), \
            ratings.select(item).where(F.lit(False)).withColumn("b", none)
    pairs = cut_lineage(ratings.groupBy(user, item).agg(
        F.count(F.lit(1)).cast("double").alias("c"), F.sum(F.col(value) - F.lit(mu)).alias("s")))
    system = _System(pairs, user, item, lam)
    # Conjugate gradients preconditioned by the diagonal, from x = 0: r = g, z = r / m, p = z.
    state = cut_lineage(system.start().select(
        "i", "m", F.lit(0.0).alias("x"), F.col("g").alias("r"), (F.col("g") / F.col("m")).alias("p")), "bias-state")
    rr = _scalar(state, F.sum(F.col("r") * F.col("r")))
    rz = _scalar(state, F.sum(F.col("r") * F.col("r") / F.col("m")))
    floor = rr * 1e-26
    for _ in range(max_steps):
        if rr ** 0.5 <= lam * tol or rr <= floor:
            break
        ap = system.apply(state, "p")
        step = cut_lineage(state.join(ap, "i"), "bias-step")
        alpha = rz / _scalar(step, F.sum(F.col("p") * F.col("av")))
        new_r = F.col("r") - alpha * F.col("av")
        sums = step.agg(F.sum(new_r * new_r), F.sum(new_r * new_r / F.col("m"))).collect()[0]
        new_rr, new_rz = sums[0] or 0.0, sums[1] or 0.0
        beta = new_rz / rz
        state = cut_lineage(step.select(
            "i", "m", (F.col("x") + alpha * F.col("p")).alias("x"), new_r.alias("r"),
            (new_r / F.col("m") + beta * F.col("p")).alias("p")), "bias-state")
        rr, rz = new_rr, new_rz
    else:
        raise RuntimeError(f"offsets did not settle within {max_steps} steps")
    return mu, system.user_offsets(user, state), system.items.join(state, "i").select(item, F.col("x").alias("b"))
