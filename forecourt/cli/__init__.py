"""Command-line interface."""

import json
import logging
from collections.abc import Sequence

from forecourt.cli.arguments import build_parser
from forecourt.errors import InputError, ModelError, TrainingError
from forecourt.session import build_session
from forecourt.sources.locations import LocationResolver

log = logging.getLogger("forecourt")
