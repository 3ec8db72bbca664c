"""DataFrame-to-DataFrame operators: normalisation, dedupe, merge, replay and reports."""
