"""tracksmith: reconcile and analyse music-library metadata with Spark.

A library is an audio folder tree, a series of property-list exports of its
track database and a folder of playlist exports. tracksmith reads all three
at scale, matches audio files to library tracks (strict keys first, then the
file name alone), keeps an append-only catalog that splits collaboration
credits into individual artists, and publishes track, artist and playlist
tables together with audits of everything that did not match or parse.

Every job is a composition of DataFrame transformations; Python runs on the
executors only where bytes must be decoded (audio headers, playlist files).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
