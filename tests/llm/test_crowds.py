"""Check candidate grouping for a frequent seed against brute-force pairwise alignment."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tallyhouse.llm.contexts import EXACT_WORD_DTYPE, Contexts, MatchThresholds
from tallyhouse.llm.crowds import group_holders, pack_runs, pick_groups, shared_runs
from tallyhouse.llm.leftovers import _encode_batches
from tests.llm.texts import words

SEED = 7


def apply_random_edits(rng, tokens, edit_rate):
    # Synthetic edits: word substitutions, deletions and insertions.
    edits = ((["other"], [], [word, "more"], [word]) for word in tokens)
    return [
        word
        for options in edits
        for word in rng.choices(options, [edit_rate] * 3 + [3 - 3 * edit_rate])[0]
    ]


def group_by_similarity(members, thresholds):
    occurrences = [
        {
            "member": i,
            "seed": SEED,
            "rank": i,
            "seeks": is_query,
            "first": position,
            "last": position,
        }
        for i, (_, position, is_query) in enumerate(members)
    ]
    texts = pa.record_batch(
        {
            "text": [text for text, *_ in members],
            "wanted": [[member] for member in occurrences],
        }
    )
    all_packs, source_packs = (
        pa.Table.from_batches(pack_runs(thresholds, range(1), [batch]))
        for batch in (texts, texts.filter([not is_query for *_, is_query in members]))
    )
    runs, groups = defaultdict(list), defaultdict(set)
    for run in shared_runs(all_packs).to_pylist():
        runs[run["member"]].append(run)
    sizes = {"holders": len(members), "span": thresholds.seed_words}
    queries = pa.RecordBatch.from_pylist(
        [{**m, **sizes, "runs": runs[m["member"]]} for m in occurrences if m["seeks"]]
    )
    query_groups = pa.Table.from_batches(pick_groups(thresholds, [queries]))
    last_ids = (
        query_groups.group_by("group")
        .aggregate([("member", "max")])
        .rename_columns({"member_max": "last_id"})
    )
    for row in (
        query_groups.to_pylist() + group_holders(source_packs, last_ids).to_pylist()
    ):
        groups[row["member"]].add(row["group"])
    return groups


def find_aligned_pairs(members, thresholds):
    (encoded,) = _encode_batches(
        EXACT_WORD_DTYPE, [pa.record_batch({"text": [text for text, *_ in members]})]
    )
    rows = [
        {
            "rank": rank,
            "seeks": is_query,
            "places": [position],
            "context": encoded["context"][rank].as_py(),
        }
        for rank, (_, position, is_query) in enumerate(members)
    ]
    return {
        (query, source)
        for query, *_, source in Contexts(
            pa.array([rows]), EXACT_WORD_DTYPE, thresholds
        ).passages()
    }


@pytest.mark.parametrize(
    "likeness",
    [MatchThresholds(50, 0.8), MatchThresholds(30, 0.9), MatchThresholds(24, 0.5)],
)
def test_query_shares_candidate_group_with_source(likeness):
    rng = random.Random(1)
    seed = words(0, likeness.seed_words)
    sources = []
    copies = []
    for i in range(1, 401):
        context = words(i, likeness.min_words)
        position = rng.randint(0, len(context))
        sides = context[:position], context[position:]
        before, after = (
            apply_random_edits(rng, side, 1 - likeness.min_identity) for side in sides
        )
        sources.append((" ".join([*sides[0], *seed, *sides[1]]), position, False))
        copies.append((" ".join([*before, *seed, *after]), len(before), True))
    groups = group_by_similarity(sources + copies, likeness)
    pairs = find_aligned_pairs(sources + copies, likeness)
    assert len(pairs) > 100
    assert all(groups[query] & {SEED, *groups[source]} for query, source in pairs)
