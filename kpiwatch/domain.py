"""Domain constants for the activity logs. String matching is always exact and case-sensitive."""

FEED = "feed"
MESSAGES = "messages"
SERVICES = (FEED, MESSAGES)
# Both services combined, with users deduplicated across them.
APP = "app"

# Known values of the action, os and source log columns, in chart stacking order.
VIEW = "view"
LIKE = "like"
ACTIONS = (VIEW, LIKE)
IOS = "iOS"
ANDROID = "Android"
OPERATING_SYSTEMS = (IOS, ANDROID)
TRAFFIC_SOURCES = ("organic", "ads")

KNOWN_SEGMENTS = {"source": TRAFFIC_SOURCES, "os": OPERATING_SYSTEMS}
