"""Postings layout and query evaluation for one shard of a length-stratified index.

A stratum is the set of documents in a shard that share the length normaliser m. Within a stratum,
a term's postings form one run per term frequency, in descending order. The term has the same impact
on every document in a run, and the first run's impact is an upper bound for the whole stratum.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rampline.llm.arrays import (
    to_list_array,
    iter_run_slices,
    expand_ranges,
    flatten_list_array,
    find_run_starts,
)
from rampline.llm.terms import TokenizedTexts

_POSTINGS_AT_ONCE = 2**20


class Bm25(NamedTuple):
    """Fixed-point BM25 scoring, with ``k1`` in tenths and ``b`` in hundredths."""

    k1: int = 12
    b: int = 25

    def normalisers(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Compute each document's length normaliser m, which is 100 at the mean corpus length."""
        return (
            100 - self.b + self.b * lengths.astype(object) * n_docs // n_terms
        ).astype(np.int64)

    def impacts(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Compute the impact of term frequency ``tf``, in millionths of the term's weight."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1 * m)


def build_stratified_postings(
    terms: TokenizedTexts, m: np.ndarray
) -> dict[str, pa.Array]:
    """Build each term's postings: ``df``, document indices (``docs``), and m, tf, size per run."""
    term_doc_keys = terms.codes.astype(np.int64) * len(m) + terms.text_numbers()
    term_doc_keys, tf = np.unique(term_doc_keys, return_counts=True)
    term, doc = (
        indices.astype(np.int32) for indices in np.divmod(term_doc_keys, len(m))
    )
    strata, stratum = np.unique(m, return_inverse=True)
    term_stratum_keys = term * np.int64(len(strata)) + stratum[doc]
    order = np.argsort(term_stratum_keys * (tf.max() + 1) - tf, kind="stable")
    term, doc, tf = term[order], doc[order], tf[order]
    run_starts = find_run_starts(term_stratum_keys[order], tf)
    term_starts = find_run_starts(term)
    first_runs = np.searchsorted(run_starts, term_starts)
    return {
        "term": terms.vocabulary,
        "df": pa.array(np.diff(term_starts, append=len(doc))),
        "run_m": to_list_array(first_runs, m[doc[run_starts]]),
        "run_tf": to_list_array(first_runs, tf[run_starts].astype(np.int32)),
        "run_size": to_list_array(
            first_runs, np.diff(run_starts, append=len(doc)).astype(np.int32)
        ),
        "docs": to_list_array(term_starts, doc),
    }


class Hits(NamedTuple):
    """Search hits as parallel arrays of query ids, document indices and scores."""

    query: np.ndarray
    doc: np.ndarray
    score: np.ndarray


class ShardSearch:
    """Evaluates a block of queries against one shard.

    ``postings`` holds the ``build_stratified_postings`` output for the query terms. Each row also
    lists the ``queries`` that contain the term and its ``weights`` in those queries.
    """

    def __init__(self, postings: pa.Table, scoring: Bm25):
        run_term, run_m = flatten_list_array(postings["run_m"])
        run_tf, run_size = (
            flatten_list_array(postings[name])[1] for name in ("run_tf", "run_size")
        )
        strata, run_stratum = np.unique(run_m, return_inverse=True)
        self._n_strata = len(strata)
        self._run_cell = run_term * len(strata) + run_stratum
        self._run_impact = scoring.impacts(run_tf.astype(np.int64), run_m)
        self._run_start = np.concatenate([[0], np.cumsum(run_size)])

        # Order documents by stratum so that each stratum's scores occupy a contiguous array.
        docs = flatten_list_array(postings["docs"])[1]
        doc_stratum = np.full(docs.max() + 1, len(strata))
        doc_stratum[docs] = np.repeat(run_stratum, run_size)
        self._doc_at = np.argsort(doc_stratum, kind="stable")
        self._places = np.argsort(self._doc_at)[docs]
        self._first_place = np.searchsorted(
            doc_stratum[self._doc_at], np.arange(len(strata) + 1)
        )

        term_idx, query_ids = flatten_list_array(postings["queries"])
        query_order = np.argsort(query_ids, kind="stable")
        self._use_term = term_idx[query_order]
        self._use_weight = flatten_list_array(postings["weights"])[1][query_order]
        self._queries, query_starts = np.unique(
            query_ids[query_order], return_index=True
        )
        self._first_use = np.append(query_starts, len(query_order))
        self.visits = 0

    def best(self, limit: int) -> Hits:
        """Return each query's top ``limit`` documents with a positive score.

        Ties are broken by lowest document index. Each query visits strata in descending order of
        their score upper bounds and terminates early once a bound falls below its top-k threshold.
        All queries advance in lockstep, one stratum per iteration.
        """
        bounds = self._bounds()
        hits = Hits(*np.empty((3, 0), np.int64))
        thresholds = np.ones(len(bounds), np.int64)
        active = np.arange(len(bounds))
        for next_stratum in np.argsort(-bounds, axis=1, kind="stable").T:
            active = active[bounds[active, next_stratum[active]] >= thresholds[active]]
            if not len(active):
                break
            self.visits += len(active)
            hit_batches = self._visit(active, next_stratum[active], thresholds[active])
            for new_hits in hit_batches:
                query, doc, score = map(np.concatenate, zip(hits, new_hits))
                order = np.lexsort((doc, -score, query))
                rank = (
                    np.arange(len(order))
                    - np.searchsorted(query[order], query[order])
                    + 1
                )
                top_k = order[rank <= limit]
                kth = order[rank == limit]
                hits, thresholds[query[kth]] = (
                    Hits(query[top_k], doc[top_k], score[top_k]),
                    score[kth],
                )
        return hits._replace(query=self._queries[hits.query])

    def _bounds(self) -> np.ndarray:
        """Compute the score upper bound per query and stratum from each term's first run."""
        first_runs = find_run_starts(self._run_cell)
        max_impacts = np.zeros((self._use_term.max() + 1, self._n_strata), np.int64)
        max_impacts.flat[self._run_cell[first_runs]] = self._run_impact[first_runs]
        term_bounds = max_impacts[self._use_term] * self._use_weight[:, None]
        return np.add.reduceat(term_bounds, self._first_use[:-1])

    def _visit(self, queries: np.ndarray, strata: np.ndarray, thresholds: np.ndarray):
        """Score one stratum per query and yield batches of hits that meet ``thresholds``."""
        query_idx, query_term_idx = expand_ranges(
            self._first_use[queries], self._first_use[queries + 1]
        )
        term_stratum_keys = (
            self._use_term[query_term_idx] * self._n_strata + strata[query_idx]
        )
        start_run, end_run = np.searchsorted(
            self._run_cell, [term_stratum_keys, term_stratum_keys + 1]
        )
        start_pos = self._first_place[strata]
        end_pos = self._first_place[strata + 1]
        cost = np.bincount(
            query_idx, self._run_start[end_run] - self._run_start[start_run]
        )
        cost += end_pos - start_pos
        for batch in iter_run_slices((np.cumsum(cost) - cost) // _POSTINGS_AT_ONCE):
            term_slice = slice(*np.searchsorted(query_idx, [batch.start, batch.stop]))
            slot_query, doc_pos = expand_ranges(start_pos[batch], end_pos[batch])
            slot_offset = find_run_starts(slot_query) - start_pos[batch]
            run_query_term, run = expand_ranges(
                start_run[term_slice], end_run[term_slice]
            )
            posting_run, posting = expand_ranges(
                self._run_start[run], self._run_start[run + 1]
            )
            run_score = (
                self._use_weight[query_term_idx[term_slice]][run_query_term]
                * self._run_impact[run]
            )
            slot = (
                slot_offset[query_idx[term_slice] - batch.start][run_query_term][
                    posting_run
                ]
                + self._places[posting]
            )
            score = np.zeros(len(doc_pos), np.int64)
            np.add.at(score, slot, run_score[posting_run])
            is_hit = score >= thresholds[batch][slot_query]
            yield Hits(
                queries[batch][slot_query[is_hit]],
                self._doc_at[doc_pos[is_hit]],
                score[is_hit],
            )
