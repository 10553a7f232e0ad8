"""SentencePiece encoding and decoding using suffix-array matching over batches of text."""

from ledgermill.llm.pieces.codec import PieceCodec

__all__ = ["PieceCodec"]
