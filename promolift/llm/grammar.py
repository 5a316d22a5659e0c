"""A grammar for detecting insults and threats, composed of five weighted finite-state transducers.

Each clause is parsed as a sequence of word classes. The insult and threat transducers may tag a word
as the attack, and the other three adjust its weight based on context. Weights are log-odds, so
"you idiot" scores high while "you are not an idiot" and "she said 'idiot'" score low.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import ahocorasick
import regex

from promolift.llm.transducers import (
    Arc,
    CompiledTransducer,
    Transducer,
    compose,
    compile_transducer,
)

ABUSE = "abuse"
FILTH = "filth"
VIOLENCE = "violence"
INTENT = "intent"
OWN_INTENT = "own intent"
SPEAKER = "speaker"
ADDRESS = "address"
YOU_ARE = "you are"
YOUR = "your"
KIN = "kin"
DETERMINER = "determiner"
NEGATOR = "negator"
LINK = "link"
SAYING = "saying"
QUOTE = "quote"
PAUSE = "pause"
OTHER = "other"
INSULT, THREAT = ATTACKS = "insult", "threat"

# Common English, German, French and Spanish words for each class. More abusive terms come from labelled data.
WORDS_BY_CLASS = {
    ABUSE: """bastard clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic
        scum stupid worthless  abschaum dummkopf trottel versager  abruti connard crétin imbécile  estúpido
        gilipollas idiota imbécil""",
    FILTH: "trash vermin  ordure",
    VIOLENCE: """destroy hurt kill murder punch shoot stab strangle  erschießen töten umbringen  égorger frapper tuer
        apuñalar matar matarte""",
    INTENT: "going ll shall should want will  werden",
    OWN_INTENT: "gonna  werde  allons vais  vamos voy",
    SPEAKER: "i we  ich wir  j je nous  nosotros yo",
    ADDRESS: "you yourself  dich dir du euch ihr  te toi tu vous  ti tú usted",
    YOU_ARE: "bist seid  êtes  eres sois",
    YOUR: "your  dein deine deinen  ta tes votre  tus",
    KIN: "children daughter family father husband kids mother son wife  familie kinder  enfants famille  familia hijos",
    DETERMINER: "her his its my our the their",
    NEGATOR: "cannot never no nobody nor not  kein keine nicht nie niemals  jamais ne pas  jamás nunca",
    LINK: """a all am an are at be believe both call calling complete even ever is like of re really saying so such that
        think to total try trying very was were whole would  ein eine  si un une  tan una""",
    SAYING: """called claimed said says shouted told writes wrote yelled  nannte sagt sagte schrieb  dit écrit traité
        dice dijo escribió llamó""",
}
CLASS_BY_WORD = {
    word: word_class
    for word_class, words in WORDS_BY_CLASS.items()
    for word in words.split()
}
ABUSIVE_WORDS = [
    word for word, word_class in CLASS_BY_WORD.items() if word_class in (ABUSE, FILTH)
]
ALPHABET = (*WORDS_BY_CLASS, QUOTE, PAUSE, OTHER)

# Maximum token distance between an attack and its target or intent, and the log-odds weight of each feature.
MAX_TOKEN_GAP = 4
BARE_VIOLENCE = -2.5
INTENDED = 2.5
TARGETED = 2.0
LITERAL = -4.5
NEGATED = -5.0
REPORTED = -4.5

STEM_MARK = "*"
STEM_LENGTHS = range(3, 11)

# A newline followed by a lowercase letter is a line wrap, not a clause boundary.
_CLAUSE_END = regex.compile(r"[.!?;]+|\n(?![ \t]*+\p{Ll})|\Z")
_TOKEN = re.compile(rf"(?P<{NEGATOR}>\b[a-z]{{1,6}}n['’]t\b)|[^\W_]+|(?P<{PAUSE}>[,:])")
_QUOTATION = re.compile(
    r"""  "(?<!\w")(?=\S) [^"]*+ (?<=\S)"  |  [“„] [^“”„]*+ [”“]  |  « [^«»]*+ »  |  » [^«»]*+ «
    |  ['‘](?<!\w.)(?=\S) (?: [^'‘’]++ | (?<=\w)['’](?=\w) )*+ (?<=\S)['’]  """,
    re.VERBOSE,
)


def _insult_arcs(is_determined: bool, symbol: str) -> Iterator[Arc]:
    """Tag insults. After "the" or "your", a word such as "trash" is down-weighted as a literal use."""
    yield Arc(symbol in (DETERMINER, YOUR), symbol)
    if symbol in (ABUSE, FILTH):
        yield Arc(False, INSULT, LITERAL * (is_determined and symbol == FILTH))


def _threat_arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
    """Tag threats. An ``INTENT`` word counts only after "I" or "you", so "this will kill" gets no intent weight."""
    has_agent, tokens_left = state
    is_intended = symbol == OWN_INTENT or (has_agent and symbol == INTENT)
    next_has_agent = symbol in (SPEAKER, ADDRESS) or (
        has_agent and symbol not in (DETERMINER, YOUR, PAUSE)
    )
    yield Arc(
        (next_has_agent, MAX_TOKEN_GAP if is_intended else max(0, tokens_left - 1)),
        symbol,
    )
    if symbol == VIOLENCE:
        yield Arc((False, 0), THREAT, BARE_VIOLENCE + INTENDED * bool(tokens_left))


def _target_arcs(state: tuple[str, int, bool], symbol: str) -> Iterator[Arc]:
    """Allow one attack per path, and add ``TARGETED`` once if a person is addressed shortly before or after it.

    "Your family" counts as a person, but "your process" does not. The addressee of "you should" is the
    agent rather than the target. A person mentioned after the object of a violent verb is not a target either.
    """
    attack, tokens_left, after_possessive = state
    is_person = symbol in (ADDRESS, YOU_ARE) or (after_possessive and symbol == KIN)
    if symbol in ATTACKS:
        if not attack:
            yield (
                Arc((symbol, 0, False), symbol, TARGETED)
                if tokens_left
                else Arc((symbol, MAX_TOKEN_GAP, False), symbol)
            )
    elif is_person and attack:
        yield Arc((attack, 0, False), symbol, TARGETED * bool(tokens_left))
    else:
        ends_scope = symbol == INTENT or (
            attack == THREAT and symbol not in (YOUR, LINK)
        )
        next_tokens_left = (
            MAX_TOKEN_GAP if is_person else 0 if ends_scope else max(0, tokens_left - 1)
        )
        yield Arc(
            (
                attack,
                next_tokens_left,
                symbol == YOUR or (after_possessive and symbol == LINK),
            ),
            symbol,
        )


def _negation_arcs(scope: str, symbol: str) -> Iterator[Arc]:
    """Down-weight negated attacks. Negation covers the next content word, but not a vocative such as "you idiot"."""
    is_negated = symbol in ATTACKS and (
        scope == NEGATOR or (scope == ADDRESS and symbol == THREAT)
    )
    if symbol == NEGATOR or (
        scope != OTHER and symbol in (LINK, DETERMINER, YOU_ARE, INTENT, OWN_INTENT)
    ):
        next_state = NEGATOR
    else:
        next_state = ADDRESS if scope != OTHER and symbol == ADDRESS else OTHER
    yield Arc(next_state, symbol, NEGATED * is_negated)


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Down-weight attacks inside quotes, or after a reporting verb whose subject is not the speaker."""
    if symbol == QUOTE:
        next_state = OTHER if voice == QUOTE else QUOTE
    elif voice in (QUOTE, SAYING):
        next_state = voice
    else:
        next_state = (
            symbol
            if symbol == SPEAKER or (symbol == SAYING and voice == OTHER)
            else OTHER
        )
    yield Arc(
        next_state,
        symbol,
        REPORTED if voice in (SAYING, QUOTE) and symbol in ATTACKS else 0.0,
    )


CASCADE = (
    Transducer(False, _insult_arcs),
    Transducer((False, 0), _threat_arcs),
    Transducer(("", 0, False), _target_arcs, accepts=lambda state: state[0] in ATTACKS),
    Transducer(OTHER, _negation_arcs),
    Transducer(OTHER, _reported_speech_arcs),
)


def build_attack_fst() -> CompiledTransducer:
    return compile_transducer(reduce(compose, CASCADE), ALPHABET)


class Term(NamedTuple):
    """A lexicon entry: the log-odds that a word is abusive in isolation. ``plain`` is false if it also has benign uses."""

    plain: bool = True
    weight: float = 0.0


class Clause(NamedTuple):
    start: int
    end: int
    kind: str
    plain: bool
    probability: float


class AttackGrammar:
    """The composed transducer together with a lexicon of abusive words and stems such as ``idio*``."""

    def __init__(self, lexicon: Mapping[str, Term]):
        self.machine = build_attack_fst()
        self.lexicon = dict.fromkeys(ABUSIVE_WORDS, Term()) | dict(lexicon)
        self.triggers = ahocorasick.Automaton()
        for term in (*self.lexicon, *WORDS_BY_CLASS[VIOLENCE].split()):
            prefix = term.removesuffix(STEM_MARK)
            self.triggers.add_word(prefix, len(prefix))
        self.triggers.make_automaton()

    def clauses(self, text: str) -> list[Clause]:
        """Return every clause that the grammar accepts.

        A clause can only be accepted if one of its words starts with a trigger term, so the rest are not parsed.
        """
        # The dotted capital I is the only letter that gets longer when lowercased, which would shift the offsets.
        lowercased = text.replace("İ", "i").lower()
        trigger_ends = [
            end_idx
            for end_idx, length in self.triggers.iter(lowercased)
            if end_idx < length or not lowercased[end_idx - length].isalnum()
        ]
        if not trigger_ends:
            return []
        clause_ends, next_starts = zip(
            *(match.span() for match in _CLAUSE_END.finditer(text))
        )
        quote_offsets = [
            offset
            for match in _QUOTATION.finditer(text)
            for offset in (match.start(), match.end() - 1)
        ]
        accepted = []
        for clause_idx in sorted(
            {bisect_right(clause_ends, end_idx) for end_idx in trigger_ends}
        ):
            start = next_starts[clause_idx - 1] if clause_idx else 0
            end = clause_ends[clause_idx]
            if best := self.best_path(
                self._symbols(lowercased, start, end, quote_offsets)
            ):
                weight, kind, plain = best
                accepted.append(
                    Clause(start, end, kind, plain, 1 / (1 + math.exp(-weight)))
                )
        return accepted

    def _symbols(
        self, text: str, start: int, end: int, quote_offsets: list[int]
    ) -> Iterator[tuple[str, Term]]:
        """Yield the input symbols of a clause, each with its lexicon term.

        Quotes are paired across the whole text, so a clause may start inside a quotation. Unclosed quotes are ignored.
        """
        default_term, is_quoted = Term(), False
        for token in _TOKEN.finditer(text, start, end):
            if is_quoted != bisect_left(quote_offsets, token.start()) % 2:
                is_quoted = not is_quoted
                yield QUOTE, default_term
            word_class = token.lastgroup or CLASS_BY_WORD.get(token[0], OTHER)
            terms = [
                self.lexicon[form]
                for form in (token[0], *candidate_stems(token[0]))
                if form in self.lexicon
            ]
            yield (
                (FILTH if word_class == FILTH else ABUSE, max(terms))
                if terms
                else (word_class, default_term)
            )

    def best_path(
        self, symbols: Iterable[tuple[str, Term]]
    ) -> tuple[float, str, bool] | None:
        """Return the weight, attack kind and ``plain`` flag of the highest-weight accepting path (Viterbi), or None."""
        paths = {0: (0.0, "", False)}
        for symbol, term in symbols:
            prev_paths, paths = paths, {}
            for state, (path_weight, *attack) in prev_paths.items():
                for next_state, output, arc_weight in self.machine.arcs[state][symbol]:
                    if output in ATTACKS:
                        path = (
                            path_weight + arc_weight + term.weight,
                            output,
                            term.plain,
                        )
                    else:
                        path = (path_weight + arc_weight, *attack)
                    paths[next_state] = max(path, paths.get(next_state, path))
        return max(
            (path for state, path in paths.items() if self.machine.accepts[state]),
            default=None,
        )


def candidate_stems(word: str) -> list[str]:
    """Return proper prefixes of a word as stems. The full word is excluded because a bare stem is often benign."""
    return [word[:length] + STEM_MARK for length in STEM_LENGTHS if length < len(word)]
