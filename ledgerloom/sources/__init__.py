"""Reading company extracts: declared schemas, consolidation and validation."""
