"""A back-off n-gram language model based on next-token counts per context (Brants et al., 2007)."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lexloom.aggregates import top_n_per_group
from lexloom.functions import text
from lexloom.functions.arrays import unnest
from lexloom.functions.sql import quoted
from lexloom.models.store import Model
from lexloom.storage import checkpoint

_FREQUENCY_ORDER = "n_occurrences DESC, next_token"


@dataclass(frozen=True)
class NgramModel(Model):
    """Counts of n-grams of up to ``order`` tokens, stored in ``followers`` as (context, next_token, n_occurrences).

    The context is the space-separated tokens preceding ``next_token``, and is empty for unigrams.
    """

    followers: DataFrame
    order: int

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, order: int = 3) -> Self:
        """Count lower-cased n-grams. An n-gram can span sentences but never rows."""
        if order < 1:
            raise ValueError("The order of a language model is at least 1")
        lag_exprs = {
            f"back{k}": f"slice(concat(array_repeat(CAST(NULL AS STRING), {k}), words), 1, size(words))"
            for k in range(order - 1, 0, -1)
        }
        words_df = df.selectExpr(f"{text.words(quoted(text_col))} AS words")
        # Count only the highest-order n-grams in the corpus, then roll those counts up to the lower orders.
        ngram_counts = (
            unnest(words_df, [], "position", next_token="words", **lag_exprs)
            .groupBy(*lag_exprs, "next_token")
            .count()
        )
        lag_cols = list(lag_exprs)
        contexts = [
            "''",
            *(" || ' ' || ".join(lag_cols[start:]) for start in range(len(lag_cols))),
        ]
        followers = (
            ngram_counts.selectExpr(
                f"explode(array({', '.join(contexts)})) AS context",
                "next_token",
                "count",
            )
            .filter("context IS NOT NULL")
            .groupBy("context", "next_token")
            .agg(expr("sum(count) AS n_occurrences"))
        )
        return cls(followers, order)

    def top_followers(self, limit: int) -> Self:
        """Keep the ``limit`` most frequent next tokens per context, ranked in ``follower_rank``."""
        counts = self.followers.select("context", "next_token", "n_occurrences")
        return replace(
            self,
            followers=top_n_per_group(
                counts, ["context"], _FREQUENCY_ORDER, limit, "follower_rank"
            ),
        )

    def pruned(self, limit: int) -> Self:
        """Apply ``top_followers`` and add a ``probability`` column based on the context totals before pruning."""
        checkpointed = replace(self, followers=checkpoint(self.followers))
        totals = checkpointed.followers.groupBy("context").agg(
            expr("sum(n_occurrences) AS total")
        )
        top_df = checkpointed.top_followers(limit).followers
        followers = top_df.join(totals, "context").selectExpr(
            *top_df.columns, "n_occurrences / total AS probability"
        )
        return replace(self, followers=followers)
