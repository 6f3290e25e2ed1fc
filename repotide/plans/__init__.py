"""The core transform: from raw fetches to one cleaned row per repository, with metrics, scores and a category."""
