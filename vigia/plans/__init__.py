"""Access-audit building blocks: conformed log, watch-list, hits, gold history and alerts."""
