"""Spark jobs for an airline's flight, ticket, staff and repair data."""

from aerotally.operators.encryption import decrypted
from aerotally.sources.dataset import Dataset, Extract, Frames
from aerotally.sources.opening import open_dataset
from aerotally.sources.store import Store

__all__ = ["Dataset", "Extract", "Frames", "Store", "decrypted", "open_dataset"]
