"""Column lists and types shared by the jobs.

Names are English snake_case inside the engine; the published Spanish
headers of the original CSV reports are kept in ``PUBLISHED_HEADERS`` and
applied only when a table is exported in that form.
"""

from __future__ import annotations

# Library track fields: (property-list key, our column, Spark type).
LIBRARY_FIELDS: list[tuple[str, str, str]] = [
    ("Track ID", "track_id", "bigint"),
    ("Persistent ID", "persistent_id", "string"),
    ("Name", "name", "string"),
    ("Artist", "artist", "string"),
    ("Album Artist", "album_artist", "string"),
    ("Album", "lib_album", "string"),
    ("Genre", "genre", "string"),
    ("Location", "location", "string"),
    ("Kind", "kind", "string"),
    ("Composer", "composer", "string"),
    ("Total Time", "total_time_ms", "bigint"),
    ("Year", "year", "bigint"),
    ("Bit Rate", "bit_rate", "bigint"),
    ("Sample Rate", "sample_rate", "bigint"),
    ("Rating", "rating", "bigint"),
    ("Album Rating", "album_rating", "bigint"),
    ("Album Rating Computed", "album_rating_computed", "boolean"),
    ("Normalization", "normalization", "bigint"),
    ("File Folder Count", "file_folder_count", "bigint"),
    ("Library Folder Count", "library_folder_count", "bigint"),
    ("Play Count", "play_count", "bigint"),
    ("Play Date", "play_date", "bigint"),
    ("Play Date UTC", "play_date_utc", "timestamp"),
    ("Compilation", "compilation", "boolean"),
    ("Explicit", "explicit", "boolean"),
    ("Rating Computed", "rating_computed", "boolean"),
]

LIBRARY_TRACK_COLUMNS = ["library_id", "snapshot_at"] + [c for _, c, _ in LIBRARY_FIELDS]

# Tag columns read from audio files, in published order.
FILE_TAG_COLUMNS = [
    "library_id", "file_name", "file_path", "title", "tag_artist", "album", "tag_album_artist",
    "genre", "release_date", "duration_seconds", "bpm", "tempo_color", "spectrum", "color",
    "tempo_timbre_color", "danceability", "tuning",
]

# The published track table: file columns, library columns, audio features.
TRACK_COLUMNS = [
    "library_id", "file_path", "match_tier", "title", "artist", "album", "album_artist", "genre",
    "release_date", "duration_seconds", "bpm", "tempo_color", "spectrum", "color",
    "tempo_timbre_color", "track_id", "kind", "total_time_ms", "year", "bit_rate", "sample_rate",
    "rating", "album_rating", "album_rating_computed", "normalization", "file_folder_count",
    "library_folder_count", "play_count", "play_date", "play_date_utc", "composer", "compilation",
    "explicit", "rating_computed", "danceability", "tuning",
]

# Columns of a published track row that come from the audio file.
TRACK_FILE_SIDE = [
    "title", "album", "genre", "release_date", "duration_seconds", "bpm", "tempo_color",
    "spectrum", "color", "tempo_timbre_color", "danceability", "tuning",
]

# Headers of the exported CSV reports (our column -> published header).
PUBLISHED_HEADERS = {
    "title": "Canción",
    "artist": "Artista",
    "album": "Álbum",
    "album_artist": "Artista del Álbum",
    "genre": "Género",
    "release_date": "Fecha",
    "duration_seconds": "Duración Segundos",
    "bpm": "bpm",
    "tempo_color": "Color Tempo de beaTunes",
    "spectrum": "Espectro de beaTunes",
    "color": "Color de beaTunes",
    "tempo_timbre_color": "Color Tempo Timbre de beaTunes",
    "track_id": "Id Pista",
    "kind": "Tipo",
    "total_time_ms": "Tiempo Total",
    "year": "Año",
    "bit_rate": "Tasa de Bits",
    "sample_rate": "Frecuencia de Muestreo",
    "rating": "Valoración",
    "album_rating": "Valoración Álbum",
    "album_rating_computed": "Valoración Álbum Computada",
    "normalization": "Normalización",
    "file_folder_count": "Cantidad Carpetas Archivo",
    "library_folder_count": "Cantidad Carpetas Biblioteca",
    "play_count": "Reproducciones",
    "play_date": "Fecha de Reproducción",
    "play_date_utc": "Fecha de Reproducción UTC",
    "composer": "Compositor",
    "compilation": "Compilación",
    "explicit": "Explícito",
    "rating_computed": "Valoración Computada",
    "danceability": "Bailabilidad",
    "tuning": "Afinación",
}

# Header of the artist catalog CSV: raw credit, individual artist.
CATALOG_HEADERS = ("Artista", "Artista Homologado")
