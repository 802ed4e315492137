"""Graph operators: ingest, ids, assembly and checks, components, messages, screening, paths, sketches."""
