"""starling: Spark jobs that turn timestamped titles and play logs into star schemas.

Two job families live here:

* the news family merges news headlines and social-media submissions into a
  day-partitioned titles dataset, tags the named entities in each title,
  builds a star schema (one fact and three dimensions with stable hashed
  keys), exports and loads it, and reports entity trends;
* the song-play family stages raw JSON play logs and a song catalog into
  typed staging tables, builds a songplays fact and four dimensions, checks
  their keys and reports listening behaviour.

Every operator is a plain function from DataFrames to DataFrames, planned by
Catalyst; the I/O helpers in ``starling.sources`` take paths as arguments.
"""

__all__ = ["session"]
