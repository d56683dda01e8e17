"""Change-log plans: per-line checks, merges and all-or-nothing replays."""
