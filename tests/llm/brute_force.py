"""Brute-force reference implementations that compute the operators' expected results."""

import heapq
import itertools
import math
import re
import string
import unicodedata
from collections import Counter, defaultdict

import numpy as np

from kpiwatch.llm.hashing import mix64, hash_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def lower_words(text):
    return words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def window_coverage_mask(selected, width, size):
    """Return a boolean mask of the positions covered by any selected window."""
    mask = [False] * size
    for start in itertools.compress(itertools.count(), selected):
        mask[start : start + width] = [True] * width
    return mask


def runs(mask):
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def quality_counts(text):
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    num_repeated = sum(
        window_coverage_mask(
            [ngram_counts[ngram] > 1 for ngram in windows(tokens, 8)], 8, len(tokens)
        )
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated,
        len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens),
    )


def ngram_buckets(text):
    """Yield the hash buckets of word unigrams, bigrams, bigram shapes and byte 1- to 3-grams."""

    def hash_word(word):
        return int(
            hash_spans(np.frombuffer(word, np.uint8), *np.array([[0], [len(word)]]))[0]
        )

    def mix_hash(value):
        return int(mix64(np.array([value], np.uint64))[0])

    word_features = [
        (hash_word(word.encode()), min(len(word.encode()), 15)) for word in words(text)
    ]
    bigrams = list(zip([(0, 0), *word_features], word_features))
    yield [word_hash >> 46 for word_hash, _ in word_features]
    yield [
        (mix_hash(prev_hash) ^ word_hash) >> 46
        for (prev_hash, _), (word_hash, _) in bigrams
    ]
    yield [
        mix_hash((prev_len * 16 + word_len) * 2 + (prev_hash == word_hash)) >> 46
        for (prev_hash, prev_len), (word_hash, word_len) in bigrams
    ]
    data = (text or "").encode() + b"\n"
    for order in (1, 2, 3):
        ngrams = [
            int.from_bytes(data[offset : offset + order], "little")
            for offset in range(len(data))
        ]
        yield [
            ((ngram << 28 - 8 * order) + order) * 0x9E3779B1 % 2**32 >> 14
            for ngram in ngrams
        ]


def text_statistics(text):
    text, tokens = text or "", tuple(words(text))
    num_bytes = len(text.encode())
    lengths = [len(word.encode()) for word in tokens]
    lines = [line for line in text.split("\n") if words(line)]
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
    ]
    char_classes += [".,;:", "!?", "|/\\_=", "#*$%&<>@^~", string.punctuation]
    byte_counts = [sum(map(text.count, chars)) for chars in char_classes] + [
        num_bytes - sum(map(str.isascii, text))
    ]
    ngram_counts = Counter(windows(tokens, 5))
    word_counts = [
        sum(length == 1 for length in lengths),
        sum(length in (2, 3) for length in lengths),
        sum(length > 20 for length in lengths),
        len(set(tokens)),
        len(list(itertools.groupby(tokens))),
        sum(
            window_coverage_mask(
                [ngram_counts[ngram] > 1 for ngram in windows(tokens, 5)],
                5,
                len(tokens),
            )
        ),
    ]
    line_counts = [
        len(tokens),
        len(set(lines)),
        sum(line[-1] in '.!?"' for line in lines),
    ]
    mean, mean_square = (
        sum(n**power for n in lengths) / max(len(tokens), 1) for power in (1, 2)
    )
    return [
        *(count / max(num_bytes, 1) for count in byte_counts),
        *(num_bytes, len(tokens), mean, mean_square - mean**2),
        *(count / max(len(tokens), 1) for count in word_counts),
        *(count / max(len(lines), 1) for count in line_counts),
    ]


def forest_score(forest, row):
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + math.exp(-margin))


def letter_ngrams(text, max_order):
    normalized = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    padded = " " * (max_order - 1) + normalized + " " * max_order
    return {
        ngram for order in range(1, max_order + 1) for ngram in windows(padded, order)
    }


def without_earlier_passages(rows, width):
    """Yield each row's id, deduplicated text, original word count and removed spans."""
    first_seen = defaultdict(lambda: math.inf)
    sort_keys = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    for sort_key, (_, text) in zip(sort_keys, rows):
        for ngram in windows(tuple(words(text)), width):
            first_seen[ngram] = min(first_seen[ngram], sort_key)
    for sort_key, (doc_id, text) in zip(sort_keys, rows):
        tokens = tuple(words(text))
        mask = window_coverage_mask(
            [first_seen[w] < sort_key for w in windows(tokens, width)],
            width,
            len(tokens),
        )
        deduped_text = " ".join(
            word for word, is_removed in zip(tokens, mask) if not is_removed
        )
        yield doc_id, deduped_text, len(tokens), runs(mask)


def without_repeated_bytes(rows, width):
    """Yield each row's id, deduplicated bytes, original byte count and removed spans."""
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(window) for text in texts for window in windows(text, width)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = window_coverage_mask(
            [hash_counts[hash(w)] > 1 for w in windows(text, width)], width, len(text)
        )
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield doc_id, deduped_bytes, len(text), runs(mask)


def shingles(text):
    tokens = tuple(lower_words(text))
    return set(windows(tokens, 5)) or ({tokens} if tokens else set())


def near_duplicate_groups(rows, min_jaccard_pct=75):
    """Return each row's id, shingle count and the minimum id in its connected component."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        min_size, max_size = sorted((len(left_shingles), len(right_shingles)))
        if (
            components[left_id] != components[right_id]
            and min_size
            and 100 * min_size >= min_jaccard_pct * max_size
        ):
            overlap = len(left_shingles & right_shingles)
            if 100 * overlap >= min_jaccard_pct * (min_size + max_size - overlap):
                min_root, max_root = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in components.items()
                }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )


def unigram_scores(training_texts, texts):
    """Yield each text's token count, in-vocabulary token count and log probability."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*lower_words(text), None]]
        yield len(freqs), sum(map(bool, freqs)), sum(
            math.log10((c + 0.5) / total) for c in freqs
        )


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ".join(lower_words(text))
    )


def ranked_documents(queries, rows, k, k1=8, b=75):
    """Yield the query id, rank, document id and BM25 score of each query's top ``k`` documents."""
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    num_docs = len(docs)
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)

    def score_term(term, term_freqs):
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_terms
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm)
        )

    for query_id, text in queries:
        query_terms = terms(text)
        scores = [
            (
                -sum(score_term(t, term_freqs) for t in query_terms if t in term_freqs),
                doc_id,
            )
            for doc_id, term_freqs in docs
        ]
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], start=1):
            if score:
                yield query_id, rank, doc_id, -score


def edit_distance(source, target):
    """Return the restricted Damerau-Levenshtein distance, where no character is edited twice."""
    distances = [
        [i + j for j in range(len(target) + 1)] for i in range(len(source) + 1)
    ]
    for i, a in enumerate(source, start=1):
        for j, b in enumerate(target, start=1):
            costs = [
                distances[i - 1][j] + 1,
                distances[i][j - 1] + 1,
                distances[i - 1][j - 1] + (a != b),
            ]
            if i > 1 and j > 1 and (source[i - 2], a) == (b, target[j - 2]):
                costs.append(distances[i - 2][j - 2] + 1)
            distances[i][j] = min(costs)
    return distances[-1][-1]


def turn_faults(turns):
    """Yield the first fault found in each ``(role, text)`` turn, or None if it is valid."""
    for index, (role, text) in enumerate(turns):
        checks = {
            "blank": not words(text),
            "duplicate": (role, text) in turns[:index],
            "truncated": not "".join(words(text)).endswith((".", "!", "?")),
        }
        yield next((fault for fault in checks if checks[fault]), None)


def min_cost_repair(turns):
    """Return the minimum cost, its edit script and the repaired turns, using uniform-cost search."""
    faults = list(turn_faults(turns))
    queue = [(0, "", (), 0)]
    while True:
        cost, edit_script, repaired, index = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edit_script, list(repaired)
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        edits = [(3, "I", [(new_role, "")], 0) for new_role in ("user", "assistant")]
        if index < len(turns):
            edits.append((4, "D", [], 1))
        if index < len(turns) and faults[index] in (None, "truncated"):
            penalty = 3 * bool(faults[index])
            edits.append((penalty, "K", [turns[index]], 1))
            edits += [
                (3 + penalty, "R", [(new_role, turns[index][1])], 1)
                for new_role in ("user", "assistant")
            ]
        for edit_cost, opcode, added_turns, num_consumed in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + opcode,
                    (*repaired, *added_turns),
                    index + num_consumed,
                ),
            )
