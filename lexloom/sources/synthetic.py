"""Generate a synthetic mixed-type table of any size for testing a cluster or a pipeline."""

import math

from pyspark.sql import DataFrame, SparkSession

from lexloom.functions.sql import let, literal

# Vocabulary of common words sampled to generate sentences.
_WORDS = """
    able about answer area begin bridge build carry center change city clear common country decide
    early energy evening family field figure follow garden ground group happen history house idea
    include kitchen language learn letter listen market matter minute modern morning music nature
    number offer open order paper people picture place plan quiet reach reason record river school
    season simple small spring station story street system table teach travel value village water
    window winter work world write young
""".split()


def trial_table(
    spark: SparkSession, n_rows: int, seed: int = 42, n_partitions: int | None = None
) -> DataFrame:
    """Generate a table with ``row_no``, two sentence columns and eight independent numeric and categorical columns.

    Each value is derived from a hash of the seed, row number and column, so any task can generate any row,
    and the output is deterministic for a given seed regardless of partitioning.
    """

    def rand_uniform(salt: str) -> str:
        return f"((shiftrightunsigned(xxhash64({seed}L, id, {salt}), 12) + 0.5D) / {2**52})"

    def rand_int(salt: str, min_value: int, max_value: int) -> str:
        return f"CAST({min_value} + floor({rand_uniform(salt)} * {max_value - min_value + 1}) AS INT)"

    def rand_choice(salt: str, values) -> str:
        return f"element_at(array({', '.join(map(literal, values))}), {rand_int(salt, 1, len(values))})"

    def rand_sentence(salt: str, min_words: int, max_words: int) -> str:
        word = rand_choice(f"{salt}, place", _WORDS)
        words = f"transform(sequence(1, {rand_int(salt, min_words, max_words)}), place -> {word})"
        return let(
            "concat(upper(left(words, 1)), substring(words, 2), '.')",
            words=f"array_join({words}, ' ')",
        )

    standard_normal = f"sqrt(-2 * ln({rand_uniform('10')})) * cos({math.tau!r}D * {rand_uniform('11')})"
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "id AS row_no",
        f"{rand_sentence('1', 3, 7)} AS text_column1",
        f"{rand_sentence('2', 4, 11)} AS text_column2",
        f"{rand_int('3', 1, 1000)} AS integer_column",
        f"{rand_int('4', 1050, 9990)} / 100 AS float_column",
        f"{rand_choice('5', 'ABCD')} AS category1",
        f"{rand_choice('6', 'XYZ')} AS category2",
        f"{rand_int('7', 0, 1)} AS binary_column",
        f"{rand_int('8', 0, 99)} AS small_int_column",
        f"{rand_int('9', 0, 1000)} / 1000 AS probability_column",
        f"round(50 + 15 * {standard_normal}, 2) AS gaussian_column",
    )
