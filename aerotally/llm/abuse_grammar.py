"""Abusive language grammar: five small transducers composed into one, plus their word lists.

Each transducer consumes and emits a sequence of token roles. The first two rewrite matching
tokens to ``ABUSE``, and the other three adjust the weight of those tokens based on context.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache, reduce

from aerotally.llm.transducers import Arc, Transducer


class TokenRole(IntEnum):
    """The role of a word or punctuation token in a clause."""

    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    HARM = 4
    PERSON = 5
    SELF = 6
    NEGATION = 7
    REPORT = 8
    QUOTE = 9
    PAUSE = 10
    STOP = 11
    LINE = 12
    ABUSE = 13


CLAUSE_TERMINATORS = frozenset({TokenRole.STOP, TokenRole.LINE})
PUNCTUATION_BY_ROLE = {
    TokenRole.QUOTE: '"',
    TokenRole.PAUSE: ",:()",
    TokenRole.STOP: ".!?;",
    TokenRole.LINE: "\n",
}

# Lexicon for each role, lowercased with apostrophes removed. Covers English and the most common
# German, French and Spanish terms. Additional insults are learned from labeled data.
WORDS = {
    TokenRole.INSULT: """
        idiot idiots idiotic moron morons imbecile stupid dumb dumbass loser losers scum scumbag
        pathetic worthless disgusting trash clown jerk asshole bastard bitch cretin halfwit dimwit
        vermin arschloch dummkopf trottel abschaum connard abruti crétin imbécile salaud idiota
        imbécil estúpido gilipollas escoria""",
    TokenRole.INTENSIFIER: "complete total utter absolute fucking bloody damn",
    TokenRole.INTENT: "will shall gonna going werde vais voy",
    TokenRole.HARM: "kill murder hurt stab shoot strangle beat destroy töten umbringen tuer matar",
    TokenRole.PERSON: """
        you youre your yourself him her hes shes them theyre dich euch vous toi eres usted""",
    TokenRole.SELF: "im am myself bin suis soy",
    TokenRole.NEGATION: """
        not never neither nor isnt arent wasnt werent aint dont wont wouldnt kein jamais nunca""",
    TokenRole.REPORT: """
        said says wrote called calls shouted claimed quoted according sagte nannte selon dijo""",
}

INTENSIFIER_WEIGHT = 1.25
BARE_THREAT_WEIGHT = 1.0
EXPLICIT_THREAT_WEIGHT = 3.0
TARGETED_WEIGHT = 2.0
SELF_DIRECTED_WEIGHT = 0.3
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.25


def insults(intensified: bool, role: int) -> Arc:
    """Tag insults as abuse, with a higher weight after an intensifier (e.g. "utter moron")."""
    if role == TokenRole.INSULT:
        return False, TokenRole.ABUSE, INTENSIFIER_WEIGHT if intensified else 1.0
    return role == TokenRole.INTENSIFIER, role, 1.0


def threats(state: tuple[str, int], role: int) -> Arc:
    """Tag harm aimed at a person as abuse, with a higher weight for stated intent (e.g. "I will hurt you")."""
    partial_match, words_left = state
    if role == TokenRole.PERSON and partial_match in ("harm", "intended harm"):
        return (
            ("", 0),
            TokenRole.ABUSE,
            BARE_THREAT_WEIGHT if partial_match == "harm" else EXPLICIT_THREAT_WEIGHT,
        )
    if role == TokenRole.INTENT:
        return ("intent", 3), role, 1.0
    if role == TokenRole.HARM:
        return ("intended harm" if partial_match == "intent" else "harm", 2), role, 1.0
    in_window = (
        words_left and role not in CLAUSE_TERMINATORS and role != TokenRole.PAUSE
    )
    return (partial_match, words_left - 1) if in_window else ("", 0), role, 1.0


def targets(state: tuple[float, int], role: int) -> Arc:
    """Upweight abuse shortly after a person reference ("you are a ..."); downweight it after a self-reference."""
    weight, words_left = state
    if role in (TokenRole.PERSON, TokenRole.SELF):
        return (
            (TARGETED_WEIGHT if role == TokenRole.PERSON else SELF_DIRECTED_WEIGHT, 4),
            role,
            1.0,
        )
    in_window = words_left and role not in CLAUSE_TERMINATORS
    next_state = (weight, words_left - 1) if in_window else (1.0, 0)
    return next_state, role, weight if role == TokenRole.ABUSE else 1.0


def negations(words_left: int, role: int) -> Arc:
    """Heavily downweight abuse within four tokens after a negation, unless a pause or clause terminator intervenes."""
    if role == TokenRole.NEGATION:
        return 4, role, 1.0
    if role in CLAUSE_TERMINATORS or role == TokenRole.PAUSE:
        return 0, role, 1.0
    return (
        max(words_left - 1, 0),
        role,
        NEGATION_WEIGHT if words_left and role == TokenRole.ABUSE else 1.0,
    )


def reported_speech(state: tuple[bool, bool], role: int) -> Arc:
    """Downweight abuse after a reporting verb, until the end of the clause or its quotation."""
    in_report, in_quote = state
    if role == TokenRole.REPORT:
        in_report = True
    elif role == TokenRole.QUOTE:
        in_report = in_quote = in_report and not in_quote
    elif role == TokenRole.LINE or (role == TokenRole.STOP and not in_quote):
        in_report = in_quote = False
    return (
        (in_report, in_quote),
        role,
        REPORTED_SPEECH_WEIGHT if in_report and role == TokenRole.ABUSE else 1.0,
    )


@cache
def abuse_transducer() -> Transducer:
    """Compose all rules into one transducer that scores a clause by the weights of arcs emitting ``ABUSE``."""
    initial_states = {
        insults: False,
        threats: ("", 0),
        targets: (1.0, 0),
        negations: 0,
        reported_speech: (False, False),
    }
    transducers = (
        Transducer.from_rule(rule, start, len(TokenRole))
        for rule, start in initial_states.items()
    )
    return reduce(Transducer.compose, transducers)
