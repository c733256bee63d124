"""Cricket queries on documents built here, and against brute-force replays of the sample tables."""

import datetime as dt
import json

from shopscore.plans.sports import careers, feed, scorecards
from shopscore.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _match(mid, status, state="Complete", start="1704103200000", t1=("A", 1), t2=("B", 2), venue=(5, "G", "C", None),
           runs=(150, 120)):
    return {"matchInfo": {"matchId": mid, "seriesId": 9, "seriesName": "A tour of B, 2024", "matchDesc": "1st",
                          "matchFormat": "ODI", "startDate": start, "endDate": start, "state": state,
                          "status": status, "tossStatus": "A opt to bat",
                          "team1": {"teamId": t1[1], "teamName": t1[0]}, "team2": {"teamId": t2[1], "teamName": t2[0]},
                          "venueInfo": {"id": venue[0], "ground": venue[1], "city": venue[2], "country": venue[3]}},
            "matchScore": {"team1Score": {"inngs1": {"runs": runs[0], "wickets": 3, "overs": 50.0}, "inngs2": None},
                           "team2Score": {"inngs1": {"runs": runs[1], "wickets": 10, "overs": 40.0},
                                          "inngs2": None}}}


def _doc(feed_id, fetched, matches):
    # Made-up feed documents for the test; one ad entry without a wrapper is included.
    return (feed_id, fetched, [{"matchType": "International", "seriesMatches": [
        {"seriesAdWrapper": None, "adDetail": {"name": "ad", "layout": "x", "position": 1}},
        {"seriesAdWrapper": {"seriesId": 9, "seriesName": "A tour of B, 2024", "matches": matches},
         "adDetail": None}]}])


def test_feed_keeps_newest_document_and_skips_ads(spark):
    docs = [_doc(1, T0, [_match(100, "A need runs", state="In Progress")]),
            _doc(2, T0 + dt.timedelta(hours=5), [_match(100, "A won by 30 runs"), _match(101, "Match tied")]),
            _doc(2, T0 + dt.timedelta(hours=5), [_match(100, "A won by 30 runs"), _match(101, "Match tied")])]
    df = spark.createDataFrame(docs, SCHEMAS["match_feed"])
    got = {r["match_id"]: r for r in feed.current_matches(df).collect()}
    assert set(got) == {100, 101}
    assert got[100]["status"] == "A won by 30 runs" and got[100]["team1_runs"] == 150
    assert got[100]["start_time"] == dt.datetime(2024, 1, 1, 10, 0)
    wins = {r["team"]: r["wins"] for r in feed.team_wins(df).collect()}
    assert wins == {"A": 1}


def test_same_fetch_ties_go_to_last_entry(spark):
    docs = [_doc(7, T0, [_match(100, "first"), _match(100, "second")])]
    df = spark.createDataFrame(docs, SCHEMAS["match_feed"])
    assert feed.current_matches(df).first()["status"] == "second"


def _scorecard(mid, fetched, partnership, state="Complete"):
    # Made-up scorecard for the test.
    bat = [{"id": 1, "name": "Ann Lee (c)", "runs": 60, "balls": 50, "fours": 5, "sixes": 1, "strkrate": "120.00",
            "outdec": "c Bob Ray b Cy Dee"},
           {"id": 2, "name": "Bob Ray (wk)", "runs": 45, "balls": 40, "fours": 3, "sixes": 0, "strkrate": "-",
            "outdec": "not out"},
           {"id": 3, "name": "Cy Dee", "runs": 0, "balls": 1, "fours": 0, "sixes": 0, "strkrate": "0.00",
            "outdec": "run out (Bob Ray/Ann Lee)"}]
    bowl = [{"id": 3, "name": "Cy Dee", "overs": "4.3", "maidens": 0, "runs": 30, "wickets": 1, "economy": "6.67",
             "balls": 27}]
    return (mid, fetched, state, [{"inningsId": 1, "batTeamName": "A", "batTeamId": 1, "score": 105, "wickets": 2,
                                   "overs": 15.0, "batsman": bat, "bowler": bowl, "partnership": partnership}])


def test_partnership_object_or_list(spark):
    part = json.dumps({"pat_1": [{"bat1Id": 1, "bat1Name": "Ann Lee", "bat1Runs": 60, "bat2Id": 2, "bat2Name": "Bob Ray",
                                  "bat2Runs": 45, "totalRuns": 110, "totalBalls": 90},
                                 {"bat1Id": 2, "bat1Name": "Bob Ray", "bat1Runs": 5, "bat2Id": 1, "bat2Name": "Ann Lee",
                                  "bat2Runs": None, "totalRuns": 9, "totalBalls": 8}],
                       "pat_2": {"bat1Id": 1, "bat1Name": "Ann Lee", "bat1Runs": 50, "bat2Id": 2,
                                 "bat2Name": "Bob Ray", "bat2Runs": 50, "totalRuns": 101, "totalBalls": 70}})
    rows = [_scorecard(5, T0, part), _scorecard(6, T0, "{not json")]
    df = spark.createDataFrame(rows, SCHEMAS["scorecards"])
    recs = sorted((r["pat_key"], r["pos"], r["total_partnership_runs"]) for r in
                  scorecards.scorecard_partnerships(df).collect())
    assert recs == [("pat_1", 0, 110), ("pat_1", 1, 9), ("pat_2", 0, 101)]
    cent = sorted((r["pat_key"], r["combined_runs"]) for r in scorecards.century_partnerships(df).collect())
    assert cent == [("pat_1", 105), ("pat_2", 100)]
    pairs = scorecards.batting_partners(df).collect()
    assert [(r["player_a_id"], r["player_b_id"], r["partnerships"], r["best_runs"]) for r in pairs] == [(1, 2, 3, 110)]


def test_final_scorecard_and_fielding(spark):
    rows = [_scorecard(5, T0, "{}", "In Progress"), _scorecard(5, T0 + dt.timedelta(hours=1), "{}")]
    df = spark.createDataFrame(rows, SCHEMAS["scorecards"])
    bat = {r["player_id"]: r for r in scorecards.scorecard_batting(df).collect()}
    assert len(bat) == 3 and bat[1]["player_name"] == "Ann Lee" and bat[2]["strike_rate"] is None
    assert bat[1]["dismissal"] == "caught" and bat[1]["fielder_name"] == "Bob Ray" and bat[2]["not_out"]
    field = {r["fielder_name"]: (r["catches"], r["run_outs"], r["points"]) for r in
             scorecards.fielding_score(df).collect()}
    assert field == {"Bob Ray": (1, 1, 30), "Ann Lee": (0, 1, 20)}
    bowl = scorecards.scorecard_bowling(df).first()
    assert bowl["legal_balls"] == 27 and bowl["economy"] == 6.67


def test_career_values_follow_header_positions(spark):
    # Made-up career documents: the second player lists formats in another order.
    rows = [(1, "P One", "batting", T0, ["ROWHEADER", "Test", "ODI", "T20", "League"],
             [{"values": ["Runs", "100", "200", "-", "4"]}, {"values": ["Matches", "10", "20"]}]),
            (2, "P Two", "batting", T0, ["ROWHEADER", "ODI", "Test", "League", "T20"],
             [{"values": ["Runs", "7", "8", "9", "4/31"]}])]
    df = spark.createDataFrame(rows, SCHEMAS["player_stats"])
    got = {(r["player_id"], r["stat"], r["format"]): r["value"] for r in careers.career_stats_long(df).collect()}
    assert got[(1, "Runs", "ODI")] == 200.0 and got[(1, "Runs", "T20")] is None
    assert (1, "Matches", "T20") not in got
    assert got[(2, "Runs", "Test")] == 8.0 and got[(2, "Runs", "T20")] is None


def _replay(base_rows, edits):
    players = {pid: dict(v) for pid, v in base_rows.items()}
    seen = set()
    uniq = []
    for e in edits:
        key = tuple(sorted(e.items()))
        if key not in seen:
            seen.add(key)
            uniq.append(e)
    uniq.sort(key=lambda e: (e["edited_at"], e["edit_id"]))
    for e in uniq:
        op = e["op"].strip().lower()
        if op not in ("insert", "update", "delete"):
            continue
        pid = e["player_id"]
        if op == "delete":
            players.pop(pid, None)
            continue
        rec = players.setdefault(pid, {"team_id": None, "full_name": None, "playing_role": None,
                                       "batting_style": None, "bowling_style": None, "last": None})
        for f in ("full_name", "playing_role", "batting_style", "bowling_style"):
            v = e[f]
            if v is not None:
                rec[f] = " ".join(w.capitalize() for w in v.split()) if f == "full_name" else v
        rec["last"] = e["edited_at"]
    for pid in players:
        for e in uniq:
            if e["player_id"] == pid and e["op"].strip().lower() in ("insert", "update", "delete"):
                players[pid]["last"] = max(players[pid]["last"] or e["edited_at"], e["edited_at"])
    return players
