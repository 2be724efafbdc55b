"""A pattern grammar for abusive clauses, built from five weighted transducers over word classes.

The insult and threat transducers mark a word as the head of a match. The target transducer accepts exactly one
head and weights it by whether it targets someone. The negation and reported-speech transducers discount a head that
is negated or attributed to someone else. Their composition scores a clause by its best match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from lexloom.llm.transducers import Arc, Transducer

OTHER = "other"
SLUR = "slur"
INTENSIFIER = "intensifier"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORTING = "reporting"
CONTRAST = "contrast"
OPENING_QUOTE = "opening quote"
CLOSING_QUOTE = "closing quote"
INSULT, THREAT = HEADS = "insult", "threat"

# English cue words for the word classes that determine clause structure.
CUE_WORDS = {
    INTENSIFIER: "absolute bloody complete damn fucking such total utter utterly",
    VIOLENCE: "beat behead burn choke destroy hurt kill lynch murder punch rape shoot slap stab strangle torture",
    INTENT: "going gonna i'll let's must ought shall should wanna want we'll will would",
    TARGET: "he he's her him she she's them they they're u y'all you you're your yourself yourselves",
    NEGATION: "ain't aren't can't cannot didn't doesn't don't hardly isn't neither never nobody nor not "
    "shouldn't wasn't weren't won't wouldn't",
    REPORTING: "according accused alleged called calling calls claimed claims described labelled quoted replied "
    "reported said says shouted told tweeted writes wrote yelled",
    CONTRAST: ", but however yet",
}

# English insults, keyed by the confidence that the word is an insult in isolation.
SLURS = {
    0.9: "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jackass moron morons scum scumbag",
    0.7: "coward creep jerk loser losers pathetic stupid worthless",
    0.45: "clown disgusting dumb filthy fool freak garbage liar parasite pig trash ugly useless vermin",
}

_ALPHABET = (OTHER, SLUR, *CUE_WORDS, OPENING_QUOTE, CLOSING_QUOTE, *HEADS)


@dataclass(frozen=True)
class AbuseGrammar:
    """Grammar parameters: the discount factors for a match and the scope of a cue in words (``reach``)."""

    unstressed_insult: float = 0.9
    unaimed_insult: float = 0.7
    unannounced_threat: float = 0.3
    unaimed_threat: float = 0.02
    negated: float = 0.1
    reported: float = 0.2
    reach: int = 4

    @property
    def bare_insult(self) -> float:
        """The discount factor for an insult with no nearby cue."""
        return self.unstressed_insult * self.unaimed_insult

    def compile(self) -> Transducer:
        """Compose the five transducers into one."""
        return reduce(
            Transducer.then,
            [
                Transducer.from_rules(_ALPHABET, False, self._insult),
                Transducer.from_rules(_ALPHABET, 0, self._threat),
                Transducer.from_rules(
                    _ALPHABET, (None, 0), self._target, self._target_at_end
                ),
                Transducer.from_rules(_ALPHABET, 0, self._negation),
                Transducer.from_rules(_ALPHABET, None, self._reported_speech),
            ],
        )

    def _countdown(self, words_left: int, symbol: str, cue: str) -> int:
        """Return the number of words left in the cue's scope. A contrast ends the scope immediately."""
        return (
            self.reach
            if symbol == cue
            else 0 if symbol == CONTRAST else max(words_left - 1, 0)
        )

    def _insult(self, is_intensified: bool, symbol: str) -> Iterator[Arc]:
        if symbol == SLUR:
            yield INSULT, 1.0 if is_intensified else self.unstressed_insult, False
        else:
            yield symbol, 1.0, symbol == INTENSIFIER

    def _threat(self, words_left: int, symbol: str) -> Iterator[Arc]:
        if symbol == VIOLENCE:
            yield THREAT, 1.0 if words_left else self.unannounced_threat, 0
        else:
            yield symbol, 1.0, self._countdown(words_left, symbol, INTENT)

    def _target(self, state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
        """Track the last target's scope before the head, and the remaining window for a target after it.

        An insult's target may appear on either side. A threat's target is its object, so it must follow the head.
        """
        head, words_left = state
        if head is None and symbol in HEADS:
            yield symbol, 1.0, (
                symbol,
                0 if symbol == INSULT and words_left else self.reach,
            )
        elif head is None:
            yield symbol, 1.0, (None, self._countdown(words_left, symbol, TARGET))
        elif symbol == TARGET:
            yield symbol, 1.0, (head, 0)
        elif symbol not in HEADS:
            yield symbol, self._target_at_end(state) if words_left == 1 else 1.0, (
                head,
                max(words_left - 1, 0),
            )

    def _target_at_end(self, state: tuple[str | None, int]) -> float:
        head, words_left = state
        if head is None:
            return 0.0
        return (
            {INSULT: self.unaimed_insult, THREAT: self.unaimed_threat}[head]
            if words_left
            else 1.0
        )

    def _negation(self, words_left: int, symbol: str) -> Iterator[Arc]:
        weight = self.negated if words_left and symbol in HEADS else 1.0
        yield symbol, weight, self._countdown(words_left, symbol, NEGATION)

    def _reported_speech(self, opened_by: str | None, symbol: str) -> Iterator[Arc]:
        """Discount heads in a quotation (until the closing quote) or indirect speech (until the next contrast)."""
        weight = self.reported if opened_by and symbol in HEADS else 1.0
        if symbol == OPENING_QUOTE or (symbol == REPORTING and not opened_by):
            opened_by = symbol
        elif symbol == CLOSING_QUOTE or (symbol == CONTRAST and opened_by == REPORTING):
            opened_by = None
        yield symbol, weight, opened_by
