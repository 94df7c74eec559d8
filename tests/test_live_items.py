"""Open carts and trending items kept from micro-batches that arrive in any order."""

import pytest
from pyspark.sql import functions as F

from retail_segments.plans import shoppers_sql
from retail_segments.sources.storage import work_dir
from retail_segments.sources.tables import read_user_actions
from retail_segments.streaming import actions
from tests.helpers import assert_same_rows, data_dir

KINDS = {"carts": (actions.cart_partials_handler, actions.compact_carts, actions.current_open_carts, shoppers_sql.OPEN_CARTS_SQL),
         "trends": (actions.sight_partials_handler, actions.compact_sights, actions.current_trending_items, shoppers_sql.TRENDING_ITEMS_SQL)}


@pytest.mark.parametrize("kind", KINDS)
@pytest.mark.parametrize("folder", ["odd"])
def test_state_does_not_depend_on_batches(spark, kind, folder):
    handler, compact, current, sql = KINDS[kind]
    state, log = work_dir(spark, kind), read_user_actions(spark, data_dir(folder))
    assert current(spark, state).collect() == []
    fold, part = handler(state), F.pmod(F.hash("event_time", "item_id"), F.lit(3))
    for batch_id, at in enumerate([2, 0]):
        fold(log.where(part == at), batch_id)
    compact(spark, state)
    fold(log.where(part == 1), 2)
    fold(log.where(part == 1), 2)  # a batch run again after a failure
    assert_same_rows(current(spark, state), sql, data_dir(folder))
