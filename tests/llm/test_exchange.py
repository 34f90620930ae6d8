from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import exchange
from creditloom.llm.exchange import Routing
from creditloom.runtime import create_local_df


def test_block_serialization_round_trip():
    columns = [
        np.array([-1, 2**62, 0]),
        np.array([7, 255], np.uint8),
        np.empty(0, np.int16),
    ]
    for expected, actual in zip(
        columns,
        exchange.deserialize_block(exchange.serialize_block(columns)),
        strict=True,
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("wanted", [1, 8, 512, 513, 17_000_000])
def test_routes_keys_to_hash_buckets_with_bounded_fan_out(wanted):
    routing = Routing.with_buckets(wanted)
    keys = np.arange(-2000, 2000)
    assert wanted <= routing.buckets < 2 * wanted
    buckets = np.full(len(keys), routing.origin(keys))
    for hop in range(routing.hops):
        previous = buckets.copy()
        for bucket in np.unique(previous).tolist():
            buckets[previous == bucket] = routing.targets(
                hop, bucket, keys[previous == bucket]
            )
            assert len(set(buckets[previous == bucket])) <= exchange.MAX_FAN_OUT
    np.testing.assert_array_equal(
        buckets, exchange.hash_to_bucket(keys, routing.buckets)
    )


def test_each_hop_uses_one_shuffle(spark, capsys):
    blocks = create_local_df(
        spark, [(0, exchange.serialize_block([np.arange(9)]))], exchange.BLOCK_SCHEMA
    )
    Routing(hops=2, fan_out=3).deliver(
        blocks,
        itemgetter(0),
        lambda bucket, _: pa.record_batch({"n": [bucket]}),
        "n long",
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
