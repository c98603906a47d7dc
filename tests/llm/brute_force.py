"""Brute-force reference implementations of the operators."""

import re
import zlib
from itertools import combinations

import pyarrow.parquet as pq
import xxhash

from tests.brute_force import smallest_reachable


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def simhash(text: str | None, width: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def simhash_components(
    doc_fingerprints: list[tuple], max_distance: int = 3
) -> list[tuple]:
    """Return ``(doc_id, fingerprint, component_id)`` for each pair of document id and unsigned fingerprint."""
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    edges = (
        pair
        for pair in combinations(distinct, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    roots = smallest_reachable(distinct, edges)
    component_ids = {}
    for doc_id, fingerprint in sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    ):
        component_ids[roots[fingerprint]] = doc_id
    return [
        (doc_id, fingerprint, component_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def base_secrets(text: str | None) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def best_fit_offsets(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    bin_loads, offsets = [], []
    for length in lengths:
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        elif len(bin_loads) == max_open_bins and length < capacity:
            bin_loads.remove(max(bin_loads))
        offsets.append(best_load)
        bin_loads += [best_load + length] if best_load + length < capacity else []
    return offsets


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2
