import datetime as dt
from collections import Counter

import pytest

from ledgerflow.plans import card_sql as S
from ledgerflow.plans import cards as C
from tests.conftest import duck


def normal(row):
    out = []
    for x in row:
        if isinstance(x, dt.datetime) and x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(x)
    return tuple(out)


CASES = [("card_transactions_parsed", S.CARD_TRANSACTIONS_PARSED_SQL),
         ("late_arrivals", S.LATE_ARRIVALS_SQL),
         ("card_message_quarantine", S.CARD_MESSAGE_QUARANTINE_SQL),
         ("category_baskets", S.CATEGORY_BASKETS_SQL)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, which, name, sql):
    tables_dir = f"{data_root}/{which}"
    want = Counter(normal(r) for r in duck(tables_dir, ["card_messages"]).sql(sql).fetchall())
    got = Counter(normal(r) for r in getattr(C, name)(spark, tables_dir).collect())
    assert got == want
