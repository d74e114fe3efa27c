"""Jobs paired with the reference SQL that states their result."""

from ticklake.plans import  keyed
from ticklake.plans import reference_sql as sql

# Jobs whose replay writes one snapshot per commit; their result equals latest_by_key.
SLOW_CASES = {
    "upsert_eager": (keyed.upsert_eager, sql.LATEST_BY_KEY),
    "compact": (keyed.compact, sql.LATEST_BY_KEY),
    "maintain_cow_table": (keyed.maintain_cow_table, sql.MAINTAIN_COW_TABLE),
    "maintain_keyed_table": (keyed.maintain_keyed_table, sql.LATEST_BY_KEY),
    "cow_mor_equivalence": (keyed.cow_mor_equivalence, sql.EMPTY_DIFFERENCES),
}
