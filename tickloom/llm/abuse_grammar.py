"""A grammar for detecting abusive clauses, composed from five small weighted finite-state transducers.

Each consumes the previous one's output, so "he said you are not an idiot" matches as an insult that is
targeted, negated and reported, and the four weights are multiplied. Most states track the number of words
remaining in a cue's scope. A clause boundary resets every transducer to its initial state.
"""

from enum import IntEnum
from functools import reduce

from tickloom.llm.transducers import Transducer, compose, build_transducer


class Symbol(IntEnum):
    """Input word classes, followed by the output symbols that the transducers emit."""

    OTHER = 0
    CLAUSE_END = 1
    ABUSE = 2
    INTENSIFIER = 3
    HARM = 4
    INTENT = 5
    TARGET = 6
    SPEAKER = 7
    NEGATOR = 8
    REPORT = 9
    CONTRAST = 10
    MENACE = 11
    NAME_CALLING = 12
    INSULT = 13
    THREAT = 14


MATCH_SYMBOLS = (Symbol.NAME_CALLING, Symbol.INSULT, Symbol.THREAT)

# Cue words for each class, in English, German, French and Spanish.
CUE_WORDS = {
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking total utter verdammter sale espèce maldito pedazo",
    Symbol.HARM: "beat burn destroy hang hurt kill murder punch shoot stab strangle töte erschieße tuer matar",
    Symbol.INTENT: "will shall gonna going should must werde werden vais allons voy vamos",
    Symbol.TARGET: "you your yourself yourselves he him she her they them du dich dir euch tu toi vous tú usted",
    Symbol.SPEAKER: "i we ich wir je nous yo nosotros",
    Symbol.NEGATOR: "not no never nobody neither nor cannot nicht nie kein keine pas jamais nunca",
    Symbol.REPORT: "said says wrote writes called calls claimed quoted shouted told sagte nannte dit dijo llamó",
    Symbol.CONTRAST: "but however yet aber sondern mais pero sino",
}

# Abusive English terms and their strengths. The weaker terms also have benign meanings.
ABUSE = {
    **dict.fromkeys(
        "asshole bastard bitch cretin dumbass idiot imbecile jackass moron scum scumbag".split(),
        1.0,
    ),
    **dict.fromkeys(
        "assholes bastards bitches cretins idiots imbeciles morons scumbags".split(),
        1.0,
    ),
    **dict.fromkeys(
        "disgusting dumb fool jerk loser losers pathetic stupid vermin worthless".split(),
        0.8,
    ),
    **dict.fromkeys(
        "clown creep filth freak garbage pig trash ugly useless".split(), 0.6
    ),
}

_INTENSIFIED = 1.5
_AIMED = 2.5
_THREATENED = 3.0
_HARM_MENTIONED = 0.3
_NEGATED = 0.15
_REPORTED = 0.3

# Scope of each cue, in words.
_INTENT_SCOPE = 3
_TARGET_SCOPE = 5
_OBJECT_SCOPE = 3
_NEGATION_SCOPE = 4


def build_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    specs = (
        (False, _insult_transition),
        (1, _threat_transition),
        ((Symbol.OTHER, 0), _target_transition),
        (0, _negation_transition),
        (Symbol.OTHER, _reported_speech_transition),
    )
    return reduce(
        compose,
        (
            build_transducer(initial_state, transition, len(Symbol))
            for initial_state, transition in specs
        ),
    )


def _insult_transition(intensified: bool, symbol: int) -> tuple[bool, int, float]:
    """Tag an abusive term as `NAME_CALLING`, with a higher weight directly after an intensifier."""
    if symbol == Symbol.ABUSE:
        return False, Symbol.NAME_CALLING, _INTENSIFIED if intensified else 1
    return symbol == Symbol.INTENSIFIER, symbol, 1


def _threat_transition(scope: int, symbol: int) -> tuple[int, int, float]:
    """Tag a harm verb as `MENACE` if it follows an intent cue or starts a clause as an imperative."""
    if symbol == Symbol.CLAUSE_END:
        return 1, symbol, 1
    if symbol == Symbol.HARM and scope:
        return 0, Symbol.MENACE, 1
    return _INTENT_SCOPE if symbol == Symbol.INTENT else max(scope - 1, 0), symbol, 1


def _target_transition(
    state: tuple[int, int], symbol: int
) -> tuple[tuple[int, int], int, float]:
    """Emit `INSULT` for name-calling after a target, and `THREAT` for a target after `MENACE` or `HARM`."""
    cue, scope = state
    if symbol == Symbol.TARGET:
        weight = {Symbol.MENACE: _THREATENED, Symbol.HARM: _HARM_MENTIONED}.get(cue)
        return (symbol, _TARGET_SCOPE), Symbol.THREAT if weight else symbol, weight or 1
    if symbol in (Symbol.MENACE, Symbol.HARM):
        return (symbol, _OBJECT_SCOPE), symbol, 1
    if symbol == Symbol.NAME_CALLING and cue == Symbol.TARGET:
        return state, Symbol.INSULT, _AIMED
    if symbol == Symbol.CONTRAST and cue == Symbol.TARGET:
        return (cue, _TARGET_SCOPE), symbol, 1
    return (
        (
            (cue, scope - 1)
            if scope > 1 and symbol != Symbol.CLAUSE_END
            else (Symbol.OTHER, 0)
        ),
        symbol,
        1,
    )


def _negation_transition(scope: int, symbol: int) -> tuple[int, int, float]:
    """Heavily downweight matches within a negator's scope. A contrast word ends the scope."""
    if symbol in MATCH_SYMBOLS:
        return scope, symbol, _NEGATED if scope else 1
    if symbol in (Symbol.CLAUSE_END, Symbol.CONTRAST):
        return 0, symbol, 1
    return _NEGATION_SCOPE if symbol == Symbol.NEGATOR else max(scope - 1, 0), symbol, 1


def _reported_speech_transition(voice: int, symbol: int) -> tuple[int, int, float]:
    """Downweight matches after a reporting verb in the same clause, unless the author is quoting themselves."""
    if symbol in (Symbol.CLAUSE_END, Symbol.CONTRAST):
        return Symbol.OTHER, symbol, 1
    if voice == Symbol.REPORT:
        return voice, symbol, _REPORTED if symbol in MATCH_SYMBOLS else 1
    sets_voice = symbol == Symbol.SPEAKER or (
        symbol == Symbol.REPORT and voice != Symbol.SPEAKER
    )
    return symbol if sets_voice else Symbol.OTHER, symbol, 1
