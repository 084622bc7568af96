"""DataFrame-to-DataFrame operators: cleaning, bouts, history, store, profiling."""
