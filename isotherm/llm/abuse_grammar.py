"""A weighted grammar for detecting abusive clauses, composed from five small finite-state transducers.

The input is a line's sequence of word classes. Insults and threats emit ``ABUSE`` on an arc whose
weight is discounted for negation and reported speech. The arc that ends a clause weights the
whole clause according to whether it targets a person.
"""

from dataclasses import dataclass
from functools import reduce

from isotherm.llm.transducers import Arc, Transducer

WORD = "word"
INSULT = "insult"
INTENSIFIER = "intensifier"
INTENT = "intent"
VIOLENCE = "violence"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
ABUSE = "abuse"
ALPHABET = (
    WORD,
    INSULT,
    INTENSIFIER,
    INTENT,
    VIOLENCE,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    ABUSE,
)
CLAUSE_ENDS = (PAUSE, STOP)

# Lexicon of words and punctuation for each class. Insults in other languages are learned from labels.
_WORDS_BY_CLASS = {
    INSULT: "bastard clown coward cretin disgusting dumb fool freak idiot idiots imbecile jerk liar loser losers "
    "moron morons pathetic scum stupid trash ugly useless vermin worthless",
    INTENSIFIER: "absolute absolutely complete completely damn fucking such total totally utter utterly",
    INTENT: "deserve deserves going gonna i'll shall should wanna want we'll will",
    VIOLENCE: "beat burn choke destroy die hang hurt kill murder punch shoot stab strangle",
    TARGET: "he he's her him she she's them they they're u you you're your yourself "
    "dich dir du euch tu toi vous eres usted tú",
    NEGATION: "aren't don't hardly isn't never no nobody not wasn't won't wouldn't "
    "kein keine nicht nie jamais pas nunca",
    REPORT: "according alleged called claimed claims quoted reported said says told wrote "
    "sagte schrieb dit écrit dijo escribió",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but",
    STOP: ". ! ? ;",
}
WORD_CLASSES = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}


@dataclass(frozen=True)
class AbuseGrammar:
    """Grammar with a score multiplier per pattern. ``reach`` is the scope, in words, of a negation or intent."""

    intensified: float = 1.5
    negated: float = 0.15
    reported: float = 0.25
    targeted: float = 3.0
    reach: int = 3

    def transducer(self) -> Transducer:
        """Compose all rules into a single transducer."""
        rules = (
            (False, self._insult),
            (0, self._threat),
            (0, self._negation),
            ((False, False), self._reported_speech),
            (False, self._target),
        )
        return reduce(
            Transducer.compose,
            (Transducer.from_rule(start, ALPHABET, rule) for start, rule in rules),
        )

    def _insult(self, is_intensified: bool, symbol: str) -> Arc:
        if symbol == INSULT:
            return Arc(False, ABUSE, self.intensified if is_intensified else 1.0)
        return Arc(symbol == INTENSIFIER, symbol)

    def _threat(self, words_left: int, symbol: str) -> Arc:
        """Treat a violent verb as a threat only within the scope of a preceding intent word."""
        is_threat = symbol == VIOLENCE and words_left
        return Arc(
            self._countdown(words_left, symbol, INTENT), ABUSE if is_threat else symbol
        )

    def _negation(self, words_left: int, symbol: str) -> Arc:
        is_negated = symbol == ABUSE and words_left
        return Arc(
            self._countdown(words_left, symbol, NEGATION),
            symbol,
            self.negated if is_negated else 1.0,
        )

    def _reported_speech(self, state: tuple[bool, bool], symbol: str) -> Arc:
        """Down-weight abuse inside quotation marks, or between a reporting verb and the end of its sentence."""
        is_quoted, is_reported = state
        next_state = (
            is_quoted != (symbol == QUOTE),
            symbol == REPORT or (is_reported and symbol != STOP),
        )
        return Arc(
            next_state,
            symbol,
            self.reported if symbol == ABUSE and (is_quoted or is_reported) else 1.0,
        )

    def _target(self, has_target: bool, symbol: str) -> Arc:
        if symbol in CLAUSE_ENDS:
            return Arc(False, symbol, self.targeted if has_target else 1.0)
        return Arc(has_target or symbol == TARGET, symbol)

    def _countdown(self, words_left: int, symbol: str, trigger: str) -> int:
        if symbol == trigger:
            return self.reach
        return 0 if symbol in CLAUSE_ENDS else max(words_left - 1, 0)
