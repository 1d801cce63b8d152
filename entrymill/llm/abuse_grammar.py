"""A weighted finite-state grammar that detects abusive clauses from their word tags.

    (insult | threat) o target o negation o reported speech

The first two transducers mark one word of the clause as the offence. The others weight it by
context, so "you are an idiot" scores high, while "you are not an idiot", "she said you are an
idiot" and "kill the process" score low.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator
from functools import reduce

from entrymill.llm.transducers import (
    Arc,
    CompiledTransducer,
    Transducer,
    compose,
    union,
)

OTHER, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, CONTRAST = TAGS = range(8)
INSULTING, THREATENING = OFFENCES = (8, 9)

# Lexicon for each tag, with one line each for English, German, French and Spanish.
WORDS_BY_TAG = {
    INSULT: """idiot idiots moron morons stupid imbecile loser scumbag jerk bastard asshole dumbass
        dummkopf trottel arschloch vollidiot
        imbécile crétin connard abruti
        idiota imbécil estúpido gilipollas""",
    VIOLENCE: """kill hurt stab shoot strangle murder
        töten töte umbringen erschießen
        tuer étrangler poignarder
        matar apuñalar estrangular""",
    INTENT: """will ll gonna going shall
        werde werden
        vais allons
        voy vamos""",
    TARGET: """you your yours yourself
        du dich dir euch
        tu toi te vous
        tú eres usted""",
    NEGATION: """not never nobody isn aren wasn don doesn didn wouldn ain
        nicht kein keine niemals
        pas jamais
        no nunca""",
    REPORT: """said says called calls wrote claimed shouted quoted
        sagte nannte schrieb
        dit écrit traité
        dijo llamó escribió""",
    CONTRAST: """but
        aber sondern
        mais
        pero sino""",
}

# Multipliers applied to an offence's weight in each context.
NO_INTENT_WEIGHT = 0.6
NO_TARGET_WEIGHTS = {INSULTING: 0.65, THREATENING: 0.05}
NEGATION_WEIGHT = 0.15
REPORTED_SPEECH_WEIGHT = 0.4

# Maximum distance, in words, at which a cue applies.
CUE_WINDOW_WORDS = 3

_DONE_STATE = "done"


def build_abuse_transducer() -> CompiledTransducer:
    """Compose the full grammar into a single compiled transducer."""
    transducers = (
        union(_build_insult_transducer(), _build_threat_transducer()),
        _build_target_transducer(),
        _build_negation_transducer(),
        _build_reported_speech_transducer(),
    )
    return CompiledTransducer(reduce(compose, transducers), len(TAGS))


def _update_cue_countdown(remaining: int, tag: int, cue: int) -> int:
    """Return the number of words left in the cue's window after the current word."""
    if tag == cue:
        return CUE_WINDOW_WORDS
    return 0 if tag == CONTRAST else max(remaining - 1, 0)


def _build_insult_transducer() -> Transducer:
    def arcs(marked: bool, tag: int) -> Iterator[Arc]:
        yield tag, 1.0, marked
        if tag == INSULT and not marked:
            yield INSULTING, 1.0, True

    return Transducer([False], arcs, float)


def _build_threat_transducer() -> Transducer:
    def arcs(state: Hashable, tag: int) -> Iterator[Arc]:
        yield tag, 1.0, (
            _DONE_STATE
            if state == _DONE_STATE
            else _update_cue_countdown(state, tag, INTENT)
        )
        if tag == VIOLENCE and state != _DONE_STATE:
            yield THREATENING, 1.0 if state else NO_INTENT_WEIGHT, _DONE_STATE

    return Transducer([0], arcs, lambda state: float(state == _DONE_STATE))


def _build_target_transducer() -> Transducer:
    """Build the transducer that down-weights offences with no nearby target.

    Each state holds the offence awaiting a target, if any, and the words left in the cue window.
    """

    def arcs(state: Hashable, tag: int) -> Iterator[Arc]:
        if state == _DONE_STATE:
            yield tag, 1.0, _DONE_STATE
            return
        offence, remaining = state
        if tag in OFFENCES:
            yield tag, 1.0, _DONE_STATE if remaining else (tag, CUE_WINDOW_WORDS)
        elif offence is None:
            yield tag, 1.0, (None, _update_cue_countdown(remaining, tag, TARGET))
        elif remaining and tag == TARGET:
            yield tag, 1.0, _DONE_STATE
        else:
            yield tag, 1.0, (offence, max(remaining - 1, 0))

    def final_weight(state: Hashable) -> float:
        return 1.0 if state == _DONE_STATE else NO_TARGET_WEIGHTS.get(state[0], 0.0)

    return Transducer([(None, 0)], arcs, final_weight)


def _build_negation_transducer() -> Transducer:
    def arcs(remaining: int, tag: int) -> Iterator[Arc]:
        weight = NEGATION_WEIGHT if remaining and tag in OFFENCES else 1.0
        yield tag, weight, _update_cue_countdown(remaining, tag, NEGATION)

    return Transducer([0], arcs, lambda state: 1.0)


def _build_reported_speech_transducer() -> Transducer:
    def arcs(in_reported_speech: bool, tag: int) -> Iterator[Arc]:
        weight = (
            REPORTED_SPEECH_WEIGHT if in_reported_speech and tag in OFFENCES else 1.0
        )
        yield tag, weight, tag == REPORT or (in_reported_speech and tag != CONTRAST)

    return Transducer([False], arcs, lambda state: 1.0)
