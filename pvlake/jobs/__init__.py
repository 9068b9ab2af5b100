"""Entry points taking a session and paths: one function per report or pipeline, plus lake upkeep and scheduled runs."""
