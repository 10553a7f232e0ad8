"""An exact Jaccard similarity join on word n-grams, as a blocked sparse matrix product."""

from ledgermill.llm.jaccard.join import JaccardJoin, drop_near_duplicates

__all__ = ["JaccardJoin", "drop_near_duplicates"]
