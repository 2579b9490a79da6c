"""DataFrame operators: batching, decoding, conformance, ordering and reports."""
