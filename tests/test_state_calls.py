"""Stream state is read and written no more often than needed, as every call is a round trip."""

import pandas as pd

from streamkeel.streaming.processors import OrderTimeoutProcessor


class Store:
    """Stands in for the state store and its timers, and counts the calls."""

    def __init__(self):
        self.calls, self.timers = 0, set()

    def getValueState(self, name, schema):
        return Value(self)

    def listTimers(self):
        self.calls += 1
        return iter([(t,) for t in self.timers])

    def registerTimer(self, at):
        self.calls += 1
        self.timers.add(at)

    def deleteTimer(self, at):
        self.calls += 1
        self.timers.discard(at)

    def getCurrentWatermarkInMs(self):
        return 0


class Value:
    def __init__(self, store):
        self.store, self.value = store, None

    def exists(self):
        self.store.calls += 1
        return self.value is not None

    def get(self):
        self.store.calls += 1
        return self.value

    def update(self, value):
        self.store.calls += 1
        self.value = value

    def clear(self):
        self.update(None)


def test_a_new_order_needs_four_calls():
    store, orders = Store(), OrderTimeoutProcessor()
    orders.init(store)
    rows = pd.DataFrame({"ts_ms": [1000], "event_id": [1], "event_type": ["create"], "user_id": [7], "amount": [5.0]})
    assert not [*orders.handleInputRows(("a",), iter([rows]), store)]
    assert store.calls == 4 and store.timers == {1001}
