"""Which documents of a bucket have their shingle sets compared."""

import numpy as np
import pyarrow as pa

from featurelake.llm.fingerprints import BAND_ROWS, PERMUTATIONS, _band_keys, _with_possible_partner, fewest_equal


def test_a_pair_is_compared_in_its_first_shared_band_only():
    places = np.random.default_rng(3).integers(0, 1 << 16, (3, PERMUTATIONS)).astype("<u2")
    places[1, BAND_ROWS + 2 :] = places[0, BAND_ROWS + 2 :]
    packed = [row.tobytes() for row in places]
    keys = _band_keys(pa.array(packed, pa.binary())).view(np.int64)
    shared = np.flatnonzero(keys[0] == keys[1])
    assert shared.tolist() == list(range(2, keys.shape[1]))
    cells = [
        pa.record_batch({"cell": [k] * 3, "band": [int(keys[0, k])] * 3, "id": [7, 8, 9], "component": [7, 8, 9], "places": pa.array(packed, pa.binary())})
        for k in shared.tolist()
    ]
    found = pa.Table.from_batches(_with_possible_partner(fewest_equal(0.8))(iter(cells)))
    assert found.select(["cell", "id"]).to_pylist() == [{"cell": 2, "id": 7}, {"cell": 2, "id": 8}]
