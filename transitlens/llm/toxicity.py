"""Toxicity scores from a learned lexicon, its misspellings and the words around a hit.

The lexicon is a trie of whole words and of stems that take any ending.  A Levenshtein
automaton runs along the trie: its states are trie nodes with the errors made so far, so
one pass over a word finds every term within the error budget, and most words end after
a few letters.  How much a hit counts depends on how often such hits were toxic in the
labelled sample; hits in quotations are counted and weighted on their own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from transitlens.llm.worker import rows_by_size

# the labelled sample that the lexicon is learned from
TOXIC_DOCUMENTS = 2000
CLEAN_DOCUMENTS = 4000
# a term stands in at least so many contexts, and in so large a share of the toxic sample
LEAST_CONTEXTS = 5
LEAST_SHARE = 0.02
STEMS = range(4, 9)
MAX_EDITS = 1
# shorter terms must match exactly
FUZZY_LENGTH = 5
CONTEXT = 6
# share of toxic documents among those that only quote, until the sample shows it, and how many documents that counts
QUOTED = 0.2
QUOTED_DOCUMENTS = 5
BASE = 0.01
WORD = re.compile(r"[^\W_]+(?:[@$!*'][^\W_]+)*")
OPENING, CLOSING = "\"'«“„‘‹", "\"'»”“’›"


def words_of(token: str) -> list[str]:
    return WORD.findall(token)


class Automaton:
    """Levenshtein automaton over a trie of terms; stems end in ``*``.

    States are built when a word first reaches them.  The first letter must be right, and
    so must every letter of a stem.
    """

    def __init__(self, terms: Iterable[str], max_edits: int = MAX_EDITS):
        self.max_edits = max_edits
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = term
        start = frozenset({(0, 0)})
        self.states, self.moves = [start], [{}]
        self.numbers = {start: 0}
        self.found: list[tuple[dict, dict]] = [({}, {})]

    def _number(self, state: frozenset) -> int:
        if not state:
            return -1
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            whole: dict[str, int] = {}
            stems: dict[str, int] = {}
            for node, errors in state:
                for end, into in ((node, whole), (self.children[node].get("*"), stems)):
                    term = self.ends[end] if end is not None else None
                    if term and (not errors or into is whole and len(term) >= FUZZY_LENGTH):
                        into[term] = min(errors, into.get(term, errors))
            self.found.append((whole, stems))
        return self.numbers[state]

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after: dict[int, int] = {}

        def add(node: int, errors: int) -> None:
            # a letter that is missing in the word costs an error and no step
            if errors <= self.max_edits and errors < after.get(node, self.max_edits + 1):
                after[node] = errors
                for mark, child in self.children[node].items():
                    if mark != "*":
                        add(child, errors + 1)

        for node, errors in state:
            for mark, child in self.children[node].items():
                if mark != "*" and (mark == letter or node):
                    add(child, errors + (mark != letter))
            if node:
                add(node, errors + 1)
        return frozenset(after.items())

    def matches(self, word: str) -> dict[str, int]:
        """Terms within the error budget of a word, or of its start for stems, with their errors."""
        state, out = 0, {}
        for letter in word:
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self._number(self._step(self.states[state], letter))
            state = moves[letter]
            if state < 0:
                return out
            for term, errors in self.found[state][1].items():
                out[term] = min(errors, out.get(term, errors))
        return out | self.found[state][0]


@dataclass
class Lexicon:
    """Terms, and the share of documents with a hit that were toxic, by term and errors.

    ``quoted`` has the shares of documents that have the term in quotations only.
    """

    terms: list[str]
    weights: dict[tuple[str, int], float] = field(default_factory=dict)
    quoted: dict[tuple[str, int], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.automaton = Automaton(self.terms)
        self.seen: set[str] = set()
        self.hits: dict[str, list[tuple[str, int]]] = {}

    def __getstate__(self) -> tuple:
        return self.terms, self.weights, self.quoted

    def __setstate__(self, state: tuple) -> None:
        self.terms, self.weights, self.quoted = state
        self.__post_init__()

    def hit_tokens(self, tokens: list[str]) -> set[str]:
        """Those of a text's tokens that hold a term; the lookups of each token are remembered."""
        distinct = set(tokens)
        if len(self.seen) > 500_000:
            self.seen, self.hits = set(), {}
        for token in distinct - self.seen:
            found = [m for word in words_of(token) for m in self.automaton.matches(word).items()]
            if found:
                self.hits[token] = found
            self.seen.add(token)
        return distinct & self.hits.keys()

    def score(self, text: str) -> float:
        """Probability that one of the hits is abuse; a text without hits has the base score.

        Quotations count once, by the worst term in them.
        """
        tokens = text.lower().split()
        hit = self.hit_tokens(tokens)
        clean = 1 - BASE
        if hit:
            best: dict[str, float] = defaultdict(float)
            quoted = 0.0
            for at, token in enumerate(tokens):
                if token in hit:
                    if is_quoted(tokens, at):
                        quoted = max(quoted, *(self.quoted.get(m, 0.0) for m in self.hits[token]), 0.0)
                        continue
                    for term, errors in self.hits[token]:
                        best[term] = max(best[term], self.weights.get((term, errors), 0.0))
            for weight in (*best.values(), quoted):
                clean *= 1 - weight
        return 1 - clean


def is_quoted(tokens: list[str], at: int) -> bool:
    """True if a quotation opens at or shortly before a token and closes at or shortly after it."""
    def closes(token: str) -> bool:
        return token.rstrip(".,;:!?")[-1:] in tuple(CLOSING)

    for before in range(at, max(-1, at - CONTEXT - 1), -1):
        if before < at and closes(tokens[before]):
            return False
        if tokens[before][0] in OPENING:
            break
    else:
        return False
    for after in range(at, min(len(tokens), at + CONTEXT + 1)):
        if after > at and tokens[after][0] in OPENING:
            return False
        if closes(tokens[after]):
            return True
    return False


def learn(toxic: list[str], clean: list[str]) -> Lexicon:
    """A lexicon from toxic and clean sample texts.

    A term is a word, or a stem of one, that clean texts hardly use except in quotations, and
    that stands between many different neighbours in toxic ones.  Words that only come with a copied passage
    always have the same neighbours, and so don't count.
    """
    def forms(word: str) -> list[str]:
        return [word, *(word[:n] + "*" for n in STEMS if n <= len(word))]

    common: Counter[str] = Counter()
    for text in clean:
        tokens = text.lower().split()
        near = {at for start, token in enumerate(tokens) if token[0] in OPENING for at in range(start, start + CONTEXT + 1)}
        common.update({f for word in {w for at, token in enumerate(tokens) if not (at in near and is_quoted(tokens, at))
                                      for w in words_of(token)} for f in forms(word)})
    documents: Counter[str] = Counter()
    for text in toxic:
        documents.update({f for word in set(words_of(text.lower())) for f in forms(word)})
    few = 0.02 * len(clean) / max(1, len(toxic))
    least = max(LEAST_CONTEXTS, LEAST_SHARE * len(toxic))
    contexts: dict[str, set[int]] = {f: set() for f, n in documents.items() if n >= least and common[f] <= few * n}
    for text in toxic:
        words = ["", *words_of(text.lower()), ""]
        for at in range(1, len(words) - 1):
            for form in forms(words[at]):
                if form in contexts:
                    contexts[form].add(hash((words[at - 1], words[at + 1])))
    good = {f for f, c in contexts.items() if len(c) >= least}
    terms = []
    for form in sorted(good, key=lambda f: (len(f), f)):
        # of a stem and a longer form that covers the same documents, the longer one is enough
        longer = [f for f in good if f != form and f.startswith(form.rstrip("*")) and len(f) > len(form) - 1]
        if not (form.endswith("*") and any(documents[f] >= 0.95 * documents[form] for f in longer)):
            terms.append(form)
    stems = tuple(t[:-1] for t in terms if t.endswith("*"))
    terms = [t for t in terms if not any(t.rstrip("*") != s and t.startswith(s) for s in stems)]
    lexicon = Lexicon(terms)
    plain, quoted = (defaultdict(lambda: [0, 0]) for _ in range(2))
    only_quoted = [0, 0]
    for label, texts in enumerate((clean, toxic)):
        for text in texts:
            tokens = text.lower().split()
            hit = lexicon.hit_tokens(tokens)
            places = [at for at, token in enumerate(tokens) if token in hit] if hit else []
            used = {m for at in places if not is_quoted(tokens, at) for m in lexicon.hits[tokens[at]]}
            for match in used:
                plain[match][label] += 1
            # beside plain abuse, a quotation says nothing
            if places and not used:
                only_quoted[label] += 1
                for match in {m for at in places for m in lexicon.hits[tokens[at]]}:
                    quoted[match][label] += 1
    weight = len(clean) / max(1, len(toxic))

    def share(counts: list[int], start: float, documents: float) -> float:
        return (weight * counts[1] + start * documents) / (weight * counts[1] + 2 * counts[0] + documents)

    # unseen misspellings count half, until the sample shows them in clean texts
    matches = [(t, e) for t in terms for e in range(MAX_EDITS + 1)]
    lexicon.weights = {m: share(plain[m], 0.5, 1) for m in matches}
    usual = share(only_quoted, QUOTED, QUOTED_DOCUMENTS)
    lexicon.quoted = {m: share(quoted[m], usual, QUOTED_DOCUMENTS) for m in matches}
    return lexicon


def fit(docs: DataFrame, labels: DataFrame, usable: Column, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic") -> Lexicon:
    """Learns from at most ``TOXIC_DOCUMENTS`` and ``CLEAN_DOCUMENTS`` labelled rows.

    ``usable`` says by columns of ``labels`` which rows may be used.  Null labels don't
    count.  Without toxic examples the lexicon is empty and every text has the base score.
    """
    ids = None
    for label, limit in ((1, TOXIC_DOCUMENTS), (0, CLEAN_DOCUMENTS)):
        some = labels.where(usable & (F.col(label_column) == label)).select(id_column, label_column).distinct() \
            .orderBy(F.xxhash64(id_column), id_column).limit(limit)
        ids = some if ids is None else ids.unionByName(some)
    rows = docs.select(id_column, text_column).join(F.broadcast(ids), id_column) \
        .where(F.col(text_column).isNotNull()).orderBy(id_column, text_column) \
        .limit(2 * (TOXIC_DOCUMENTS + CLEAN_DOCUMENTS)).toLocalIterator()
    texts: tuple[list[str], list[str]] = ([], [])
    for row in rows:
        texts[int(row[label_column])].append(row[text_column])
    return learn(texts[1], texts[0])


def add_scores(docs: DataFrame, lexicon: Lexicon, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Adds the toxicity of the whole text, from 0 to 1, to all columns; null counts as empty.

    A column that already has the name of the result is replaced.
    """
    docs = docs.drop(score_column)
    schema = docs.select("*").schema.add(score_column, DoubleType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_by_size(batches, text_column, 4 << 20):
            scores = [lexicon.score(text or "") for text in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, score_column])

    return docs.mapInArrow(run, schema)
