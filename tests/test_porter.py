import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexloom.functions.porter import stem
from lexloom.operators.queries import review_stems
from tests import plain
from tests.compare import assert_same_rows, read_table_rows

# Words from Porter's paper, with their expected stems after all steps.
EXAMPLES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
    hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
    rational:ration valenci:valenc digitizer:digit conformabli:conform radicalli:radic differentli:differ vileli:vile
    analogousli:analog vietnamization:vietnam predication:predic operator:oper feudalism:feudal decisiveness:decis
    hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic
    formative:form formalize:formal electriciti:electr electrical:electr goodness:good revival:reviv allowance:allow
    inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust defensible:defens irritant:irrit
    replacement:replac adjustment:adjust dependent:depend adoption:adopt communism:commun activate:activ
    homologous:homolog effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control
    roll:roll generalizations:gener oscillators:oscil
""".split()


@pytest.mark.parametrize("example", EXAMPLES)
def test_porter_paper_examples(example):
    word, expected = example.split(":")
    assert stem(word) == expected


def test_later_revisions_are_not_applied():
    assert [stem("archaeology"), stem("possibly")] == ["archaeologi", "possibli"]


def test_each_step_tries_only_the_longest_suffix():
    assert [stem("agreement"), stem("element"), stem("opinion")] == [
        "agreement",
        "element",
        "opinion",
    ]


@given(st.text("abeilnstyz-é", max_size=12))
def test_stem_never_lengthens_words_and_preserves_unsupported_tokens(word):
    assert len(stem(word)) <= len(word)
    assert stem(word) == word or re.fullmatch("[a-z]{3,}", word)


def test_review_query_stems_every_token(spark, awkward_dir):
    expected = [
        (r["review_id"], list(map(stem, plain.words(r["content"]))))
        for r in read_table_rows(awkward_dir, "reviews")
    ]
    assert_same_rows(review_stems(spark, awkward_dir), expected)
