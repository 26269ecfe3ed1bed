"""Scalability tests: memory, shuffles and broadcasts must stay bounded as the tables grow."""
