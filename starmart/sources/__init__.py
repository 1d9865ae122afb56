"""Sources and sinks: the raw extracts and the warehouse's layer tables."""

from starmart.sources.extracts import CORRUPT, Extracts, extract_path, read_extract
from starmart.sources.warehouse import LAYERS, Warehouse

__all__ = ["CORRUPT", "LAYERS", "Extracts", "Warehouse", "extract_path", "read_extract"]
