"""DataFrame-to-DataFrame operators: cleaning, reports, counters and keyed-store replays."""
