"""Domain constants that determine the tracker's results: topics, categories, weights and limits."""

from datetime import datetime

# Default reference time for the named queries. Results use an explicit UTC timestamp, never the wall clock.
AS_OF = datetime(2025, 6, 30, 12)

# Crawl search criteria. A repository found under several topics is attributed to the first one.
SEED_LANGUAGE = "python"
SEED_TOPICS = (
    "llm",
    "rag",
    "agents",
    "computer-vision",
    "nlp",
    "machine-learning",
    "deep-learning",
    "transformers",
    "generative-ai",
    "stable-diffusion",
    "langchain",
)

# Category labels and the topics that map to each.
CATEGORY_TOPICS = {
    "RAG / Retrieval": ("rag", "retrieval-augmented-generation"),
    "AI Agents": ("agents", "ai-agents", "langchain", "autogen"),
    "LLM / Language Models": (
        "llm",
        "large-language-model",
        "gpt",
        "chatgpt",
        "transformers",
    ),
    "Image Generation": ("stable-diffusion", "diffusion", "text-to-image"),
    "Computer Vision": (
        "computer-vision",
        "object-detection",
        "image-classification",
        "yolo",
    ),
    "NLP": (
        "nlp",
        "natural-language-processing",
        "text-classification",
        "sentiment-analysis",
    ),
    "ML Framework": (
        "machine-learning",
        "deep-learning",
        "pytorch",
        "tensorflow",
        "jax",
    ),
    "Data / ML Ops": ("mlops", "data-pipeline", "feature-store"),
}
OTHER_CATEGORY = "Other AI"
CATEGORIES = (*CATEGORY_TOPICS, OTHER_CATEGORY)

# Score components and their weights, in summation order.
MOMENTUM_WEIGHTS = {
    "stars_share": 0.40,
    "push": 0.30,
    "fork_share": 0.15,
    "issues_share": 0.15,
}
MAINTENANCE_WEIGHTS = {"push": 0.50, "recent_release": 0.30, "issue_health": 0.20}

# Recency settings in days: push decay horizon, recent release cutoff, and the sentinel for "never pushed".
PUSH_HORIZON_DAYS = 365
RECENT_RELEASE_DAYS = 90
NEVER_PUSHED_DAYS = 9999

# Limits per ingest run: the most starred repositories per topic, then the fastest-growing new ones.
TOP_PER_TOPIC = 150
RISING_LOOKBACK_DAYS = 60
RISING_PER_TOPIC = 200
RISING_TOTAL = 100

# Maximum stored text lengths in code points, and the README cache TTL.
DESCRIPTION_LENGTH = 4_000
README_LENGTH = 50_000
README_CACHE_HOURS = 24

# GitHub base URLs for repository pages and raw files, and the login suffix of bot accounts.
PAGE_URL = "https://github.com/"
RAW_FILE_URL = "https://raw.githubusercontent.com/"
BOT_SUFFIX = "[bot]"
