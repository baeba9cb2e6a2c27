"""Jobs that wire sources and operators together: each takes a session and a folder of raw tables."""
