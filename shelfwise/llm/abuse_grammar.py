"""A pattern grammar for abusive clauses, composed from small weighted finite-state transducers.

Words are first mapped to roles. The insult and threat transducers rewrite matching patterns as
attacks. Each path then selects one attack in the clause as its focus, and the target, negation and
reported-speech transducers weight that attack by its context. A clause's weight is the sum over all
paths: 1 for a bare insult, higher if it is targeted, and much lower if it is negated or quoted.
"""

from collections.abc import Iterator
from functools import reduce

from shelfwise.llm.transducers import Arc, Transducer

ROLES = range(13)
OTHER, INSULT, MILD_INSULT, INTENSIFIER, INTENT, VIOLENCE = ROLES[:6]
TARGET, NEGATION, REPORT, QUOTE, PAUSE, ATTACK, FOCUS = ROLES[6:]
CLAUSE_END = len(ROLES)

# A clause with none of these roles has weight 0.
TRIGGER_ROLES = (INSULT, MILD_INSULT, VIOLENCE)

# English lexicon, without apostrophes. Insults in any language are also learned from labels.
WORDS_BY_ROLE = {
    INSULT: "asshole bastard cretin dimwit dumbass halfwit idiot imbecile jackass moron scumbag",
    MILD_INSULT: "brainless dumb fool jerk stupid",
    INTENSIFIER: "absolute bloody complete fucking such total utter",
    INTENT: "deserve deserves going gonna ill shall should wanna will",
    VIOLENCE: "beat burn choke hang hurt kill lynch murder punch shoot stab strangle torture",
    TARGET: "he her hes him she shes them they theyre u ur you your youre yourself",
    NEGATION: "aint arent cannot cant dont hardly isnt never nobody not wasnt werent wont wouldnt",
    REPORT: "alleged called claimed claims quoted reported said says shouted told tweeted wrote",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", although but however yet",
    CLAUSE_END: ". ! ? ;",
}

MILD_WEIGHT = 0.5
INTENSIFIED_WEIGHT = 1.5
THREAT_WEIGHT = 0.5
BARE_VIOLENCE_WEIGHT = 0.05
TARGETED_WEIGHT = 3.0
NEGATED_WEIGHT = 0.05
REPORTED_WEIGHT = 0.1

# Scope of a cue, in words. Cues apply forwards; targets also apply backwards.
CONTEXT_WINDOW = 4
BACKWARD_CONTEXT_WINDOW = 2

_DONE_STATE = "done"


def abuse_grammar() -> Transducer:
    """Build the composed transducer, whose input is a clause's sequence of roles."""
    cascade = (
        Transducer.explore(ROLES[:ATTACK], False, _insult_arcs),
        Transducer.explore(ROLES, 0, _threat_arcs),
        Transducer.explore(
            ROLES, False, _focus_arcs, final_weight=lambda has_focus: has_focus
        ),
        Transducer.explore(ROLES, 0, _target_arcs),
        Transducer.explore(ROLES, 0, _negation_arcs),
        Transducer.explore(ROLES, (False, False), _reported_speech_arcs),
    )
    return reduce(Transducer.compose, cascade)


def _insult_arcs(is_intensified: bool, role: int) -> Iterator[Arc]:
    if role in (INSULT, MILD_INSULT):
        weight = MILD_WEIGHT if role == MILD_INSULT else 1.0
        yield Arc(
            ATTACK, False, weight * (INTENSIFIED_WEIGHT if is_intensified else 1.0)
        )
    else:
        yield Arc(role, role == INTENSIFIER)


def _threat_arcs(intent_window: int, role: int) -> Iterator[Arc]:
    if role == VIOLENCE:
        yield Arc(ATTACK, 0, THREAT_WEIGHT if intent_window else BARE_VIOLENCE_WEIGHT)
    else:
        yield Arc(role, CONTEXT_WINDOW if role == INTENT else max(intent_window - 1, 0))


def _focus_arcs(has_focus: bool, role: int) -> Iterator[Arc]:
    yield Arc(role, has_focus)
    if role == ATTACK and not has_focus:
        yield Arc(FOCUS, True)


def _target_arcs(window: int | str, role: int) -> Iterator[Arc]:
    """Upweight a focus that is near a target.

    A positive ``window`` counts the words left in a preceding target's scope. A negative one counts
    the words left after the focus in which a target can still appear.
    """
    if window == _DONE_STATE:
        yield Arc(role, _DONE_STATE)
    elif (window > 0 and role == FOCUS) or (window < 0 and role == TARGET):
        yield Arc(role, _DONE_STATE, TARGETED_WEIGHT)
    elif window < 0:
        yield Arc(role, window + 1 or _DONE_STATE)
    elif role == FOCUS:
        yield Arc(role, -BACKWARD_CONTEXT_WINDOW)
    else:
        yield Arc(role, CONTEXT_WINDOW if role == TARGET else max(window - 1, 0))


def _negation_arcs(window: int | str, role: int) -> Iterator[Arc]:
    """Downweight a negated focus. A pause or a second negation ends the negation scope."""
    if window == _DONE_STATE:
        yield Arc(role, _DONE_STATE)
    elif role == FOCUS:
        yield Arc(role, _DONE_STATE, NEGATED_WEIGHT if window else 1.0)
    elif role == NEGATION:
        yield Arc(role, 0 if window else CONTEXT_WINDOW)
    else:
        yield Arc(role, 0 if role == PAUSE else max(window - 1, 0))


def _reported_speech_arcs(state: tuple[bool, bool] | str, role: int) -> Iterator[Arc]:
    """Downweight a reported or quoted focus. ``state`` is (reporting verb seen, inside quotes)."""
    if state == _DONE_STATE:
        yield Arc(role, _DONE_STATE)
    elif role == FOCUS:
        yield Arc(role, _DONE_STATE, REPORTED_WEIGHT if any(state) else 1.0)
    else:
        yield Arc(role, (state[0] or role == REPORT, state[1] != (role == QUOTE)))
