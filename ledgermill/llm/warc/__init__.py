"""Web archives in the WARC format, indexed for efficient selective reads."""

from ledgermill.llm.warc.archives import (
    Archive,
    index_archive,
    open_archive,
    write_archive,
)

__all__ = ["Archive", "index_archive", "open_archive", "write_archive"]
