"""Business rules: vocabularies, thresholds and limits."""

# Placeholders for values missing from the source articles.
UNKNOWN = "Unknown"
UNDISCLOSED = "Undisclosed"
UNKNOWN_STARTUP = "Unknown Startup"
OTHER_SECTOR = "Other"

# Crawling: HTTP statuses for successful and blocked requests, and the minimum record count for a primary site.
STATUS_OK = 200
BLOCK_STATUSES = (403, 429)
MIN_PRIMARY_RECORDS = 5

# Funding rounds recognized in a card. Precedence follows list order, not position in the text.
FUNDING_ROUNDS = (
    "Pre-Seed",
    "Seed",
    "Pre-Series A",
    "Series A",
    "Series B",
    "Series C",
    "Series D",
    "Series E",
    "Bridge",
    "Angel",
    "Venture",
    "Growth",
)

# Cities recognized in a card, in order of precedence.
CITIES = (
    "Mumbai",
    "Delhi",
    "Bangalore",
    "Bengaluru",
    "Hyderabad",
    "Chennai",
    "Pune",
    "Kolkata",
    "Ahmedabad",
    "Jaipur",
    "Noida",
    "Gurugram",
    "Gurgaon",
    "Surat",
    "Indore",
    "Chandigarh",
    "Kochi",
    "Lucknow",
)

# Phrases that introduce a list of investors, in order of precedence.
INVESTOR_TRIGGERS = (
    "led by",
    "backed by",
    "participated by",
    "investors include",
    "investment from",
)

# Keywords for inferring the sector from an article's URL, and the subset that are uppercased as acronyms.
URL_SECTOR_WORDS = (
    "fintech",
    "saas",
    "healthtech",
    "edtech",
    "ecommerce",
    "logistics",
    "mobility",
    "ai",
    "ml",
    "consumer",
    "banking",
    "insurance",
    "payments",
    "retail",
    "gaming",
    "crypto",
    "blockchain",
    "agritech",
    "foodtech",
    "travel",
    "realestate",
    "proptech",
    "climate",
    "cleantech",
    "energy",
)
SECTOR_ACRONYMS = ("ai", "ml")

# Sector categories and the substrings that map to them. The first matching rule applies, so
# "hospitality" needs its own rule before "hospital".
SECTOR_RULES = (
    ("Fintech", ("fintech", "payments", "banking", "insur", "lending")),
    ("SaaS", ("saas", "software", "enterprise", "b2b")),
    ("Healthtech", ("health", "medtech", "pharma")),
    ("Travel", ("hospitality",)),
    ("Healthtech", ("hospital",)),
    ("AI/ML", ("ai", "ml", "artificial intelligence", "machine learning")),
    ("Edtech", ("edtech", "education", "e-learning")),
    ("E-commerce", ("ecommerce", "e-commerce", "marketplace", "retail")),
    ("Consumer", ("consumer", "d2c")),
    ("Foodtech", ("food", "restaurant", "delivery")),
    ("Logistics", ("logistics", "supply", "wareh")),
    ("Mobility", ("mobility", "transport", "ev", "ride")),
    ("Travel", ("travel",)),
    ("Proptech", ("proptech", "real estate", "realestate")),
    ("Climate", ("climate", "clean", "energy")),
    ("Agritech", ("agri", "farming")),
    ("Gaming", ("gaming", "games")),
    ("Media", ("media", "content")),
)
# Short keywords that match only as whole words, to avoid false positives such as "retail" and "developer".
WHOLE_WORD_SECTOR_KEYS = ("ai", "ml", "ev")

# City aliases mapped to canonical names by exact match.
CITY_ALIASES = {
    "Bengaluru": "Bangalore",
    "Gurugram": "Gurgaon",
    "New Delhi": "Delhi",
    "Delhi NCR": "Delhi",
    "NCR": "Delhi",
}

# One crore of rupees in millions of US dollars.
USD_MN_PER_CRORE = 0.12

# Exchange rates in USD per currency unit, used to check whether two reports state the same amount.
USD_RATES = {"USD": 1.0, "INR": 0.012, "EUR": 1.08, "GBP": 1.27}

# Lead ages in days: the sentinel for a missing date, and the maximum age that counts as new this week.
UNKNOWN_AGE = 999
NEW_LEAD_DAYS = 7

# Criteria for rule-based points: amount thresholds in USD millions, age thresholds in days, sectors and rounds.
LARGE_DEAL, MEDIUM_DEAL = 10, 1
FRESH_DAYS, RECENT_DAYS = 30, 90
FAVOURED_SECTORS = ("Fintech", "SaaS", "Healthtech", "AI/ML")
SCALING_STAGES = ("Series A", "Series B", "Series C")
EARLY_STAGES = ("Seed", "Angel")

# Priorities in descending order, and the minimum points or score for High and Medium.
PRIORITIES = ("High", "Medium", "Low")
HIGH_FROM, MEDIUM_FROM = 7, 4

# Lead table constraints: required columns and maximum column lengths in characters.
REQUIRED_COLUMNS = ("id", "startup_name")
LENGTH_LIMITS = {
    "id": 100,
    "startup_name": 300,
    "funding_amount_raw": 200,
    "funding_round": 100,
    "sector": 100,
    "city": 100,
    "date_published": 20,
    "article_url": 1000,
    "source": 50,
    "lead_priority": 20,
}

# Lead search: equality filter columns and page sizes.
FILTER_COLUMNS = ("sector", "funding_round", "city", "lead_priority")
DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE = 20, 100
