"""Configuration for a decoding run."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Decoding:
    """Settings for generating text from a table of (context, next_token, log_chance).

    Each prompt has up to ``beam_size`` beams. A beam's context is the longest suffix of its text that
    has next-token candidates. At each step, every beam is extended with each allowed candidate, and
    the best extensions per prompt are kept. A beam finishes on a stop token or when no candidate is
    allowed. The beam with the highest mean log probability is returned.

    Sampling adds Gumbel noise to the scores, which is equivalent to sampling by probability. The
    noise is a hash of the prompt's seed and the tokens so far, so rows share no random state and
    task retries are deterministic.
    """

    context_size: int
    min_length: int
    max_length: int
    sample: bool
    temperature: float
    top_k: int
    top_p: float
    beam_size: int
    no_repeat_size: int
    stop_tokens: tuple[str, ...]

    def __post_init__(self) -> None:
        if not 0 <= self.min_length <= self.max_length:
            raise ValueError("The output lengths must satisfy 0 <= minimum <= maximum")
        if self.temperature <= 0 or not 0 < self.top_p <= 1:
            raise ValueError(
                "The temperature cannot be negative, and top_p must lie above 0 and at most at 1"
            )
        if self.beam_size < 1 or self.no_repeat_size < 0:
            raise ValueError(
                "Decoding needs at least one beam, and the no-repeat size cannot be negative"
            )

    @property
    def can_refuse(self) -> bool:
        """Whether the no-repeat or minimum-length constraint can reject a candidate."""
        return bool(self.no_repeat_size or (self.stop_tokens and self.min_length > 1))

    @property
    def is_greedy(self) -> bool:
        """Whether every step selects the most likely allowed token."""
        return not self.sample and self.beam_size == 1

    @property
    def follower_limit(self) -> int:
        """The number of top candidates per context that are eligible for selection; 0 means no limit."""
        return (
            max(self.top_k, 0)
            if self.sample or self.beam_size > 1 or self.can_refuse
            else 1
        )

    @property
    def has_one_path(self) -> bool:
        """Whether the context alone determines the next token."""
        return self.follower_limit == 1 and not self.can_refuse

    @property
    def has_few_options(self) -> bool:
        """Whether a context's candidates fit in a single row, regardless of vocabulary size."""
        return self.follower_limit > 0 or self.pools_ties

    @property
    def pools_ties(self) -> bool:
        """Whether equally likely candidates are pooled and represented by one uniformly sampled member.

        Without top-k filtering, a context can have millions of candidates that each occurred once.
        The sampled member is scored with the total weight of its pool, which preserves each
        candidate's exact probability while processing only one row per pool at each step.
        """
        return self.sample and self.top_k <= 0 and not self.can_refuse
