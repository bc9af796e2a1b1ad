"""DataFrame-to-DataFrame operators: reports, integrity checks, changes,
guarded posting and stock allocation."""
